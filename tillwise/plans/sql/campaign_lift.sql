-- uses: campaign_outcomes
SELECT campaign, mailed.messages AS sent, control.messages AS held_out,
       mailed.conversion_rate - control.conversion_rate AS lift,
       1.96 * sqrt(mailed.conversion_rate * (1 - mailed.conversion_rate) / sent
                   + control.conversion_rate * (1 - control.conversion_rate) / held_out) AS margin,
       mailed.total_cost,
       if(lift > 0, mailed.total_cost / (lift * sent), NULL) AS cost_per_extra_conversion
FROM campaign_outcomes mailed
JOIN campaign_outcomes control USING (campaign)
WHERE mailed.arm = 'sent' AND control.arm = 'held_out'
