-- One row per result element of each futures response with a result array.
SELECT response_id, snapshot_ms, pos,
  json_extract_string(e, '$.name') AS name,
  CASE WHEN json_type(e, '$.perpetual') = 'BOOLEAN' THEN json_extract(e, '$.perpetual')::BOOLEAN END AS perpetual,
  CASE WHEN json_type(e, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.last')::DOUBLE END AS last,
  CASE WHEN json_type(e, '$.index') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.index')::DOUBLE END AS "index",
  CASE WHEN json_type(e, '$.mark') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.mark')::DOUBLE END AS mark,
  CASE WHEN json_type(e, '$.change1h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.change1h')::DOUBLE END AS change1h,
  CASE WHEN json_type(e, '$.change24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.change24h')::DOUBLE END AS change24h,
  CASE WHEN json_type(e, '$.changeBod') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.changeBod')::DOUBLE END AS changeBod,
  CASE WHEN json_type(e, '$.volumeUsd24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.volumeUsd24h')::DOUBLE END AS volumeUsd24h,
  CASE WHEN json_type(e, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.volume')::DOUBLE END AS volume,
  CASE WHEN json_type(e, '$.openInterest') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.openInterest')::DOUBLE END AS openInterest,
  CASE WHEN json_type(e, '$.openInterestUsd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.openInterestUsd')::DOUBLE END AS openInterestUsd
FROM (SELECT r.response_id, r.fetched_ms AS snapshot_ms, CAST(g.pos - 1 AS INTEGER) AS pos, r.els[g.pos] AS e
      FROM (SELECT response_id, fetched_ms, json_extract(j, '$.result[*]') AS els
            FROM (SELECT response_id, fetched_ms, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
                  FROM futures_snapshots)
            WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.result') = 'ARRAY') r,
           generate_series(1, len(r.els)) g(pos))
