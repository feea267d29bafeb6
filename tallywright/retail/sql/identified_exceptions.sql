SELECT if(list_count(item) = len(item), md5(array_to_string([check_name] || item, '|'))[:12], NULL) AS exception_id, *
FROM compared_items
WHERE is_exception
