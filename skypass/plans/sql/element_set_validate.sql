WITH $feed
SELECT set_id, object_id, reject_reason, if(reject_reason IS NULL, checksum_ok, NULL) AS checksum_ok FROM checked
