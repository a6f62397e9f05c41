"""DuckDB SQL equivalents of the graph queries."""

from triptych.plans.sql_terms import WHITESPACE_CHARS, round5

LINK_EDGES = f"""
SELECT tokens[1] AS src, tokens[2] AS dst, count(*) AS line_count
FROM (SELECT regexp_extract_all(line_text, '[^{WHITESPACE_CHARS}]+') AS tokens FROM edge_lines WHERE line_text NOT LIKE '#%')
WHERE len(tokens) = 2 GROUP BY ALL
"""

NODE_DEGREES = f"""
WITH edges AS ({LINK_EDGES})
SELECT node, coalesce(sources, 0) AS in_degree, coalesce(targets, 0) AS out_degree
FROM (SELECT dst AS node, count(*) AS sources FROM edges GROUP BY dst)
FULL JOIN (SELECT src AS node, count(*) AS targets FROM edges GROUP BY src) USING (node)
"""

SINK_NODES = f"SELECT node, in_degree FROM ({NODE_DEGREES}) WHERE out_degree = 0"

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({NODE_DEGREES})
SELECT 'in' AS direction, in_degree AS degree, count(*) AS nodes FROM degrees GROUP BY in_degree
UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree
"""

STORED_RANKS = r"""
SELECT trim(fields[1], ' ') AS node, arg_max(try_cast(fields[2] AS DOUBLE), line_id) AS stored_rank,
       count(*) AS line_count
FROM (SELECT line_id, string_split(line_text, ',') AS fields FROM rank_lines)
WHERE len(fields) = 2 AND trim(fields[1], ' ') <> '' AND regexp_full_match(fields[2], ' *[-+.0-9eE]+ *')
  AND isfinite(try_cast(fields[2] AS DOUBLE))
GROUP BY ALL
"""

RANK_CONTRIBUTIONS = f"""
SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree, coalesce(stored_rank, 1) AS src_rank,
       src_rank / out_degree AS contribution
FROM ({LINK_EDGES}) LEFT JOIN ({STORED_RANKS}) ON node = src
"""


def build_rank_history_sql(initial_ranks_sql: str, iterations: int) -> str:
    """Build a recursive query for each node's rank and absolute change per iteration, given the initial ranks."""
    new_rank = round5("0.15 + 0.85 * coalesce(sum(page_rank / out_degree), 0)")
    return f"""
    WITH RECURSIVE routes AS MATERIALIZED (
        SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM ({LINK_EDGES})
        UNION ALL SELECT node, node, NULL FROM ({NODE_DEGREES})
    ),
    history AS (
        SELECT 0 AS round_no, node, page_rank::DOUBLE AS page_rank, NULL::DOUBLE AS change FROM ({initial_ranks_sql})
        UNION ALL
        SELECT round_no + 1, dst, {new_rank}, abs({new_rank} - max(page_rank) FILTER (out_degree IS NULL))
        FROM history JOIN routes ON node = src WHERE round_no < {iterations} GROUP BY round_no, dst
    )
    FROM history
    """


RANK_HISTORY = build_rank_history_sql(
    f"SELECT node, sign(out_degree) AS page_rank FROM ({NODE_DEGREES})", 10
)

TOP_RANKED_NODES = f"""
SELECT node, (row_number() OVER (ORDER BY page_rank DESC, node))::INT AS place, page_rank, in_degree, out_degree
FROM ({RANK_HISTORY}) JOIN ({NODE_DEGREES}) USING (node)
WHERE round_no = 10 QUALIFY place <= 100
"""

PAGERANK_ROUND_LOG = f"""
SELECT round_no, count(*) AS nodes, sum(page_rank) AS total_rank,
       coalesce(sum(page_rank) FILTER (out_degree = 0), 0) AS sink_rank, max(page_rank) AS top_rank,
       sum(change) AS total_change, max(change) AS max_change
FROM ({RANK_HISTORY}) JOIN ({NODE_DEGREES}) USING (node)
WHERE round_no > 0 GROUP BY round_no
"""
