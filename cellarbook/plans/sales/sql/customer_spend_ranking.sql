SELECT *, rank() OVER downwards AS spend_rank, sum(total_spent) OVER downwards AS cumulative_spent
FROM $total_spent
WINDOW downwards AS (ORDER BY total_spent DESC)
