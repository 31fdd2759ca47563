-- The order-line table after streaming the whole export.
SQL_EXTRACT_ORDER_ITEMS
