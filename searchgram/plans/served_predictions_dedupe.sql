-- The append-only prediction table collapsed: greatest count per pair, 5 best per origin.
WITH pairs AS (
  SELECT origin, predict, max(count) AS count FROM served_predictions GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank FROM pairs
)
SELECT origin, predict, count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
