-- Parquet statistics leave out NaN, so DuckDB would let it pass the range test without isfinite.
WITH kept AS (
    SELECT id, names."primary" AS poi_name, categories."primary" AS poi_category, hex(geometry) AS wkb
    FROM map_places
    WHERE bbox.xmin BETWEEN 79.5 AND 81.9 AND bbox.ymin BETWEEN 5.9 AND 9.9 AND isfinite(bbox.xmin + bbox.ymin)
      AND categories."primary" IN (SELECT poi_category FROM poi_taxonomy)
), words AS (
    SELECT *, CASE WHEN length(wkb) <> 42 THEN NULL
                   WHEN wkb LIKE '0000000001%' THEN [wkb[11:26], wkb[27:42]]
                   WHEN wkb LIKE '0101000000%' THEN
                       [array_to_string(list_reverse(regexp_extract_all(w, '..')), '')
                        FOR w IN [wkb[11:26], wkb[27:42]]]
              END AS big_endian
    FROM kept
), decoded AS (
    SELECT *, [(1 - 2 * (('0x' || w[1:3])::INT // 2048)) * pow(2, ('0x' || w[1:3])::INT % 2048 - 1023)
               * (1 + ('0x' || w[4:16])::BIGINT / pow(2, 52)) FOR w IN big_endian] AS point
    FROM words
)
SELECT id AS osm_id, poi_name, poi_category, point[1] AS longitude, point[2] AS latitude FROM decoded
