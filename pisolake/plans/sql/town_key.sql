-- The key of the town in the column poblacion.
translate(
    regexp_replace(string_split(lower(poblacion), ', ')[-1], '[ ''\x{0300}-\x{036F}]', '', 'g'),
    'àáâäèéêëìíîïòóôöùúûüñç’' || chr(160),
    'aaaaeeeeiiiioooouuuunc'' '
)
