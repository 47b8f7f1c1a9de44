-- uses: assign_segments
SELECT customer_id, plan_name, step_no, segment, timing, action_text
FROM assign_segments
JOIN plan_steps ON list_contains(segments, segment)
