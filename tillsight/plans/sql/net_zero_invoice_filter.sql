SELECT * FROM net_zero_invoice_filter
