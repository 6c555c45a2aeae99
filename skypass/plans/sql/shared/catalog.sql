$records,
$decoded
