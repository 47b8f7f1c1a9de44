-- uses: return_rate, customer_totals
SELECT customer_id, return_qty, rates.return_rate,
       quantile_cont(rates.return_rate, 0.75) OVER () AS p75,
       -- Strictly below the quantile means that no equal value lies at or beyond its position.
       (4 * (count(*) OVER (ORDER BY rates.return_rate) - 1) < 3 * (count(*) OVER () - 1)
           AND frequency >= 2)::INT AS satisfaction_flag
FROM return_rate rates
JOIN customer_totals USING (customer_id)
