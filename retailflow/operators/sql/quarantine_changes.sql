SELECT seq, op, reason FROM (
    SELECT DISTINCT seq, op,
        CASE
            WHEN op IS NULL OR op NOT IN ('line_insert', 'line_update', 'line_delete', 'product_update')
                THEN 'invalid_op'
            WHEN op IN ('line_insert', 'line_update', 'line_delete') AND (order_id IS NULL OR product_id IS NULL)
                THEN 'null_key'
            WHEN op = 'product_update' AND product_id IS NULL THEN 'null_key'
            WHEN op = 'line_update' AND (
                set_cols IS NULL OR len(set_cols) = 0
                OR len(list_filter(set_cols, lambda c: c IS NULL
                    OR c NOT IN ('order_id', 'product_id', 'quantity', 'unit_price'))) > 0
                OR (list_contains(set_cols, 'order_id') AND new_order_id IS NULL)
                OR (list_contains(set_cols, 'product_id') AND new_product_id IS NULL)) THEN 'bad_set_cols'
            WHEN op = 'product_update' AND (
                set_cols IS NULL OR len(set_cols) = 0
                OR len(list_filter(set_cols, lambda c: c IS NULL
                    OR c NOT IN ('name', 'current_price', 'qty_on_hand'))) > 0) THEN 'bad_set_cols'
        END AS reason
    FROM line_changes
) WHERE reason IS NOT NULL
