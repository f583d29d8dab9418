SELECT request_id, status, result_key, list_transform(items, lambda item: item.id) AS item_ids
FROM responses
