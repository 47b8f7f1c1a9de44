-- uses: executive_kpis
SELECT *, (SELECT count(*) FROM plan_steps WHERE plan_name = 'recommendation') AS recommendations FROM executive_kpis
