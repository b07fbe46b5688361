-- Expected ranges, with NaN as an open bound.
SELECT parametro AS parameter, if(isnan(lo), NULL, lo) AS lo, if(isnan(hi), NULL, hi) AS hi
FROM parameter_limits
