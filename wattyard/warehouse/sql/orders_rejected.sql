-- uses: orders_judged
SELECT id, user_id, pile_id, status, created_at, reason FROM orders_judged WHERE reason IS NOT NULL
