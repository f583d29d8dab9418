SELECT result_key, position, is_item, id, title, type, description, image_url FROM stored_items
