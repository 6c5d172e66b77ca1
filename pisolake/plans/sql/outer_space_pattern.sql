-- Unicode white space at either end.
'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'
