-- Every reading of every field of the table `lines`, as lists in which field n is item n + 1.
SELECT
    *,
    [
        CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN try_cast(x AS BIGINT) END
        FOR x IN texts
    ] AS wholes,
    [
        CASE
            WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(x AS FLOAT))
            THEN try_cast(x AS FLOAT)
        END
        FOR x IN texts
    ] AS floats,
    [
        CASE
            WHEN regexp_full_match(x, '[0-9]{14}') AND x[:4] <> '0000'
            THEN try_strptime(x, '%Y%m%d%H%M%S')
        END
        FOR x IN texts[:3]
    ] AS stamps,
    [
        CASE
            WHEN regexp_full_match(x, '[0-9]{8}') AND x[:4] <> '0000'
            THEN try_strptime(x, '%Y%m%d')::DATE
        END
        FOR x IN texts[:3]
    ] AS days,
    CASE
        WHEN regexp_full_match(file_name[:14], '[0-9]{14}') AND file_name[:4] <> '0000'
        THEN try_strptime(file_name[:14], '%Y%m%d%H%M%S')
    END AS delivery_time
FROM (SELECT *, string_split(raw_line, chr(9)) AS texts FROM lines)
