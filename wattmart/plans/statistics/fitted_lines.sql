-- The least-squares line for each `fit_key` of `points`, which the surrounding query defines with
-- `share` and `price` in hundredths. The sums are exact integers. The p-value is the finite
-- series for whole degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
WITH spreads AS (
    SELECT fit_key, count(*) AS n, count(DISTINCT date) AS day_count,
        avg(share) / 100 AS mean_x, avg(price) / 100 AS mean_y,
        n * sum(share * share) - sum(share) * sum(share) AS xx,
        n * sum(share * price) - sum(share) * sum(price) AS xy,
        n * sum(price * price) - sum(price) * sum(price) AS yy
    FROM points
    WHERE share IS NOT NULL
    GROUP BY fit_key
), lines AS (
    SELECT *, xy / nullif(xx, 0) AS slope,
        xy::DOUBLE * xy / nullif(xx::DOUBLE * yy, 0) AS r_squared,
        1 - r_squared AS rest
    FROM spreads
), series AS (
    SELECT *, coalesce(list_sum([
        pow(rest, k + n % 2 / 2) * exp(lgamma(k + n % 2 / 2 + 0.5) - lgamma(k + n % 2 / 2 + 1))
        FOR k IN range((n - 2) // 2)
    ]), 0) AS terms
    FROM lines
)
SELECT *, mean_y - slope * mean_x AS intercept,
    1 - sqrt(r_squared / pi()) * terms - n % 2 * 2 / pi() * asin(sqrt(r_squared)) AS p_value
FROM series
