-- uses: line_outcomes
SELECT count(*) AS raw_rows,
       count(*) FILTER (outcome = 'anonymous') AS anonymous,
       count(*) FILTER (outcome = 'service_code') AS service_code,
       count(*) FILTER (outcome = 'return') AS return_rows,
       count(*) FILTER (outcome = 'unpriced') AS unpriced,
       count(*) FILTER (outcome = 'no_quantity') AS no_quantity,
       count(*) FILTER (outcome = 'sale') AS sale_rows
FROM line_outcomes
