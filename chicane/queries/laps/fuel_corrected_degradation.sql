WITH centred AS (
    SELECT year, compound, tyre_life - avg(tyre_life) OVER car AS a,
           lap_number - avg(lap_number) OVER car AS n, seconds - avg(seconds) OVER car AS t
    FROM tyre_laps JOIN race_sessions USING (session_id)
    WHERE session_type = 'R'
    WINDOW car AS (PARTITION BY session_id, driver, compound)
), fits AS (
    SELECT year, compound, sum(a * a) AS aa, sum(a * n) AS an, sum(n * n) AS nn,
           sum(t * a) AS ta, sum(t * n) AS tn,
           CASE WHEN aa * nn - an * an > 1e-11 * aa * nn THEN aa * nn - an * an END AS det,
           (ta * nn - tn * an) / det AS wear, (tn * aa - ta * an) / det AS fuel
    FROM centred
    GROUP BY 1, 2
)
SELECT year, compound, count(*) AS laps, wear AS wear_s_per_lap, fuel AS fuel_s_per_lap,
       sqrt(avg(power(
           t - coalesce(wear * a + fuel * n, a * ta / nullif(aa, 0), n * tn / nullif(nn, 0), 0), 2
       ))) AS rmse_s
FROM centred JOIN fits USING (year, compound)
GROUP BY ALL
HAVING count(*) >= 8
