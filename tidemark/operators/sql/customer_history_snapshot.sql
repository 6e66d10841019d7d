SELECT customer_id, version, country, valid_from, valid_to, is_current FROM history
