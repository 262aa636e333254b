"""DuckDB reference queries for the near-duplicate jobs, using brute-force pairwise comparison."""

_REACHED = """
reached(node, start) AS (
  SELECT node, node FROM nodes UNION SELECT b, start FROM reached JOIN links ON a = node),
components AS (SELECT node, min(start) AS component_id FROM reached GROUP BY node)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node, embedding::DOUBLE[] AS v, label FROM embeddings),
usable AS MATERIALIZED (
  SELECT * FROM nodes
  WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS MATERIALIZED (
  SELECT x.node AS a, y.node AS b
  FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
  WHERE x.node <> y.node AND list_cosine_similarity(x.v, y.v) >= 0.98),{_REACHED}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, component_id,
       node = component_id AS kept
FROM components"""

SHINGLE_NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
nodes AS MATERIALIZED (
  SELECT doc_id AS node, list_distinct([
    array_to_string(words[i:i + 3], ' ')
    FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)]) AS shingles
  FROM worded),
held AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
  SELECT x.node AS a, y.node AS b FROM held x JOIN held y USING (shingle)
  GROUP BY x.node, y.node, x.size, y.size
  HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),{_REACHED}
SELECT node AS doc_id, len(shingles) AS n_shingles, component_id
FROM nodes JOIN components USING (node)"""
