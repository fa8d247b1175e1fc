SELECT pair_id, side,
       (row_number() OVER (
           PARTITION BY pair_id, side
           ORDER BY if(side = 'worst', -1, 1) * round(time_lost_s, 6), corner_order
       ))::INT AS rank,
       corner_order, corner, time_lost_s,
       sum(time_lost_s) OVER (PARTITION BY pair_id, side) AS net_loss_s
FROM (SELECT *, unnest(['worst', 'best']) AS side FROM corner_time_loss)
QUALIFY rank <= if(side = 'worst', 5, 2)
