"""Reports on the wholesale tables: orders, line items, parts, customers and suppliers."""
