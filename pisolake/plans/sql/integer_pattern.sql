-- A signed integer, as group 1, with Unicode white space around it.
'^[\s\v\x{85}\pZ]*([+-]?[0-9]+)[\s\v\x{85}\pZ]*$'
