WITH curves AS (
    SELECT store_number, row_number() OVER (store ORDER BY dollar_sales DESC) AS place, count(*) OVER store AS n,
           (dollar_sales - min(dollar_sales) OVER store)
               / nullif(max(dollar_sales) OVER store - min(dollar_sales) OVER store, 0) AS y
    FROM store_sales_share WINDOW store AS (PARTITION BY store_number)
), depths AS (
    SELECT *, 1 - y - (place - 1) / nullif(n - 1, 0) AS d FROM curves
), peaks AS (
    SELECT *, lead(place, 1, n + 1) OVER (PARTITION BY store_number ORDER BY place) AS next_peak
    FROM (SELECT * FROM depths WINDOW along AS (PARTITION BY store_number ORDER BY place)
          QUALIFY d > lag(d) OVER along - 1e-9 AND d > lead(d) OVER along - 1e-9)
), knees AS (
    SELECT store_number, min(p.place)::INT AS knee
    FROM peaks p JOIN depths later USING (store_number)
    WHERE later.place > p.place AND later.place < p.next_peak AND later.d <= p.d - 1 / (p.n - 1) - 1e-9
    GROUP BY store_number
)
SELECT DISTINCT store_number, n::INT AS points, knee FROM curves LEFT JOIN knees USING (store_number)
