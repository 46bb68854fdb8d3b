-- 100 * abs_diff / expected in units of 1 / scale, rounded half up in integer arithmetic.
sign(expected) * (((abs_diff * 100)::HUGEINT * 200 * scale + abs(expected * 100)::HUGEINT)
    // nullif(abs(expected * 200)::HUGEINT, 0))
