SELECT * FROM resolve_customer_id
