fmod((67310.54841 + 3164400184.812866 * $centuries + 0.093104 * $centuries ^ 2 - 6.2e-6 * $centuries ^ 3)
    * pi() / 43200, 2 * pi())
