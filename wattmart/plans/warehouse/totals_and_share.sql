-- Totals and half-even share from the decimal columns `renewable` and `conventional` of `sums`,
-- which the surrounding query defines.
SELECT * EXCLUDE (renewable, conventional, generation, dividend, divisor, below, excess),
    renewable::DOUBLE AS total_renewable_mwh,
    generation::DOUBLE AS total_generation_mwh,
    sign(renewable) * sign(generation)
        * (below + (excess > 0 OR excess = 0 AND below % 2 = 1)::INT) / 100 AS renewable_share_pct
FROM (
    SELECT *, coalesce(renewable + conventional, renewable, conventional) AS generation,
        abs(renewable * 1000000)::HUGEINT * 10000 AS dividend,
        nullif(abs(generation * 1000000)::HUGEINT, 0) AS divisor,
        dividend // divisor AS below,
        2 * (dividend % divisor) - divisor AS excess
    FROM sums
)
