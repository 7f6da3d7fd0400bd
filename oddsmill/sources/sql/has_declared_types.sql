-- An expression: whether `item` is a JSON object whose keys in the lists `flags`, `numbers`,
-- `integers` and `lists` are missing or hold such values.
json_type(item) IS NOT DISTINCT FROM 'OBJECT'
AND len(list_filter(flags, lambda k: json_type(item, k) NOT IN ('NULL', 'BOOLEAN'))) = 0
AND len(list_filter(
    integers, lambda k: json_type(item, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) = 0
AND len(list_filter(
    numbers, lambda k: json_type(item, k) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) = 0
AND len(list_filter(lists, lambda k: json_type(item, k) NOT IN ('NULL', 'ARRAY'))) = 0
