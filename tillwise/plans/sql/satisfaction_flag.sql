-- uses: return_satisfaction
SELECT customer_id, satisfaction_flag FROM return_satisfaction
