-- `dividend / divisor` to two decimals with halves to even, in whole-number arithmetic.
sign(dividend) * (
    (200 * abs(dividend) + divisor) // (2 * nullif(divisor, 0))
    - ((200 * abs(dividend)) % (4 * nullif(divisor, 0)) = divisor)::INTEGER
) / 100
