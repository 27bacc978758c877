-- uses: normalized_locations precinct_buildings
WITH candidates AS MATERIALIZED (
    SELECT location_text, line_no, precinct,
           unnest([address_tail, address_norm]) AS short, unnest([address_norm, address_tail]) AS long
    FROM normalized_locations
    JOIN precinct_buildings ON contains(location_norm, address_norm) OR contains(address_norm, address_tail)
    WHERE address_tail IS NOT NULL AND address_norm <> ''
), windows AS MATERIALIZED (
    SELECT DISTINCT short, long, long[greatest(start, 1):start + length(short) - 1] AS piece
    FROM (SELECT short, long, unnest(range(2 - length(short), length(long) + 1)) AS start FROM candidates
          WHERE length(short) <= length(long) AND NOT contains(long, short))
), scores AS (
    -- ends[k + 1] is the shortest prefix of the short text with k characters in common with the piece so far.
    SELECT short, long, max(200 * (len(list_reduce(
        [[i] FOR i IN range(length(piece) + 1)],
        lambda ends, step: [0] || list_filter(
            list_transform(ends, lambda e, k: least(ends[k + 1], e + nullif(strpos(short[e + 1:], piece[step[1]]), 0))),
            lambda e: e IS NOT NULL)
    )) - 1) / (length(short) + length(piece))) AS score
    FROM windows
    GROUP BY short, long
)
SELECT location_text, line_no, precinct, if(contains(long, short), 100, score) AS match_score
FROM candidates LEFT JOIN scores USING (short, long)
QUALIFY row_number() OVER (PARTITION BY location_text ORDER BY match_score DESC NULLS LAST, line_no) = 1
