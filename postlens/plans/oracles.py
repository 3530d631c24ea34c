"""Oracle SQL stating what queries return, for DuckDB over the stored
tables registered as views under their own names.

The tests run each statement next to its Spark query and compare the rows.
Statements are assembled from the shared pieces below (body, current
versions, tokens, language vote, scoring), so each rule is written once.
"""

from __future__ import annotations

# Title and selftext joined by a blank line, null only when both are null.
BODY = ("CASE WHEN title IS NULL AND selftext IS NULL THEN NULL "
        "ELSE concat_ws(E'\\n\\n', title, selftext) END")
HAS_WORD = "coalesce(regexp_matches({0}, '[\\p{{L}}\\p{{N}}]'), false)"

READ_SHARD = "SELECT id, title, selftext FROM posts WHERE shard = '2017_04'"

READ_SHARD_WILDCARD = "SELECT shard, id, title, selftext FROM posts WHERE starts_with(shard, '2017')"

PROJECT_POSTS = "SELECT id, title, selftext FROM posts"

COMPOSE_BODY = f"""
SELECT id, body, NOT {HAS_WORD.format('body')} AS empty
FROM (SELECT id, {BODY} AS body FROM posts)
"""

SKIP_PROCESSED = """
SELECT id, shard, title, selftext FROM posts p
WHERE NOT EXISTS (SELECT 1 FROM scored_ids s WHERE s.id = p.id)
"""

LIMIT_BATCH = """
SELECT id, title, selftext FROM posts p
WHERE shard = '2017_04' AND NOT EXISTS (SELECT 1 FROM scored_ids s WHERE s.id = p.id)
ORDER BY id, title NULLS FIRST, selftext NULLS FIRST
LIMIT 100000
"""

NEWEST_FIRST = """
SELECT id, created_utc, title, selftext FROM posts p
WHERE starts_with(shard, '2017') AND NOT EXISTS (SELECT 1 FROM scored_ids s WHERE s.id = p.id)
ORDER BY created_utc DESC, id, title NULLS FIRST, selftext NULLS FIRST
LIMIT 1000
"""

LATEST_POST_VERSION = """
SELECT id, shard, created_utc, retrieved_on, community, author, title, selftext, url,
       num_comments, ups, over_18, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, num_comments DESC,
                            ups DESC, selftext ASC NULLS LAST) AS rn
  FROM posts WHERE id IS NOT NULL)
WHERE rn = 1
"""

DUPLICATE_POSTS_REPORT = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, num_comments DESC,
                               ups DESC, selftext ASC NULLS LAST) AS rn
  FROM posts WHERE id IS NOT NULL
)
SELECT id, count(*) AS rows,
       count(DISTINCT (shard, created_utc, retrieved_on, community, author, title, selftext,
                       url, num_comments, ups, over_18)) AS distinct_rows,
       count(DISTINCT shard) AS shards,
       count(DISTINCT coalesce(selftext, chr(1) || 'null')) > 1 AS body_changed,
       coalesce(bool_or(rn = 1 AND selftext IN ('[deleted]', '[removed]')), false)
         AND bool_or(coalesce(selftext NOT IN ('[deleted]', '[removed]'), true)) AS deleted_later
FROM ranked GROUP BY id HAVING count(*) >= 2
"""

LATE_LOADED_POSTS = """
SELECT shard, created_month, count(*) AS rows, CAST(greatest(max(delay), 0) AS BIGINT) AS max_delay_days
FROM (
  SELECT shard, strftime(make_timestamp(created_utc * 1000000), '%Y_%m') AS created_month,
         floor((epoch(make_date(CAST(substr(shard, 1, 4) AS INT), CAST(substr(shard, 6, 2) AS INT), 1))
                - created_utc) / 86400) AS delay
  FROM posts)
WHERE shard <> created_month
GROUP BY shard, created_month
"""

BACKLOG_BY_SHARD = """
WITH ids AS (SELECT DISTINCT shard, id FROM posts WHERE id IS NOT NULL),
     s AS (SELECT DISTINCT id FROM scored_ids WHERE id IS NOT NULL),
     r AS (SELECT DISTINCT id FROM prior_rejects WHERE id IS NOT NULL),
     flags AS (
       SELECT ids.shard, s.id IS NOT NULL AS scored, s.id IS NULL AND r.id IS NOT NULL AS rejected
       FROM ids LEFT JOIN s ON s.id = ids.id LEFT JOIN r ON r.id = ids.id)
SELECT shard, count(*) AS posts, count(*) FILTER (WHERE scored) AS scored,
       count(*) FILTER (WHERE rejected) AS rejected,
       count(*) - count(*) FILTER (WHERE scored) - count(*) FILTER (WHERE rejected) AS waiting
FROM flags GROUP BY shard
"""

AUDIT_SCORED_IDS = """
WITH overall AS (SELECT id, count(*) AS n FROM scored_ids WHERE id IS NOT NULL GROUP BY id),
     per AS (SELECT shard, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids
             FROM scored_ids GROUP BY shard),
     ids AS (SELECT DISTINCT shard, id FROM scored_ids WHERE id IS NOT NULL),
     flags AS (
       SELECT i.shard,
              o.n > 1 AS repeated,
              NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = i.id) AS orphan,
              EXISTS (SELECT 1 FROM posts p WHERE p.id = i.id)
                AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = i.id AND p.shard = i.shard) AS other
       FROM ids i JOIN overall o ON o.id = i.id)
SELECT per.shard, per.rows, per.null_ids,
       coalesce(sum(CASE WHEN repeated THEN 1 ELSE 0 END), 0)::BIGINT AS repeated,
       coalesce(sum(CASE WHEN orphan THEN 1 ELSE 0 END), 0)::BIGINT AS orphans,
       coalesce(sum(CASE WHEN other THEN 1 ELSE 0 END), 0)::BIGINT AS other_month
FROM per LEFT JOIN flags f ON f.shard = per.shard
GROUP BY per.shard, per.rows, per.null_ids
"""

REJECT_SUMMARY = """
WITH runs AS (SELECT id, count(DISTINCT run) AS runs FROM prior_rejects GROUP BY id)
SELECT run, error, count(*) AS rejects, count(DISTINCT r.id) AS ids,
       count(DISTINCT CASE WHEN runs > 1 THEN r.id END) AS repeat_ids,
       min(rejected_at) AS first_at, max(rejected_at) AS last_at
FROM prior_rejects r LEFT JOIN runs USING (id)
GROUP BY run, error
"""

GAZETTEER_AMBIGUITY = """
WITH pairs AS (SELECT alias, name, max(prior) AS prior FROM gazetteer
               WHERE alias IS NOT NULL AND name IS NOT NULL GROUP BY alias, name),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY alias ORDER BY prior DESC, name) AS rn,
                       max(prior) OVER (PARTITION BY alias) AS top FROM pairs)
SELECT alias, count(*) AS candidates, max(CASE WHEN rn = 1 THEN name END) AS chosen,
       count(*) FILTER (WHERE prior = top) > 1 AS tied
FROM ranked GROUP BY alias HAVING count(*) >= 2
"""

# One rating per (id, rater): latest rated_at, then the smallest polarity.
CURRENT_RATINGS = """
current_ratings AS (
  SELECT id, rater, polarity FROM (
    SELECT id, rater, polarity,
           row_number() OVER (PARTITION BY id, rater ORDER BY rated_at DESC, polarity) AS rn
    FROM post_ratings WHERE id IS NOT NULL AND rater IS NOT NULL AND polarity IS NOT NULL)
  WHERE rn = 1)
"""

RATING_CONSENSUS = f"""
WITH {CURRENT_RATINGS},
votes AS (SELECT id, polarity, count(*) AS n FROM current_ratings GROUP BY id, polarity),
ranked AS (SELECT *, max(n) OVER (PARTITION BY id) AS top, sum(n) OVER (PARTITION BY id) AS raters
           FROM votes)
SELECT id, CAST(max(raters) AS BIGINT) AS raters,
       CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN CAST(max(CASE WHEN n = top THEN polarity END) AS INT) END AS label,
       CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(top) / max(raters) END AS agreement
FROM ranked GROUP BY id
"""

RATER_ACCURACY = f"""
WITH {CURRENT_RATINGS},
others AS (
  SELECT a.id, a.rater, a.polarity AS own, b.polarity AS p, count(*) AS n
  FROM current_ratings a JOIN current_ratings b ON a.id = b.id AND a.rater <> b.rater
  GROUP BY a.id, a.rater, a.polarity, b.polarity),
best AS (
  SELECT id, rater, own, p, n, max(n) OVER (PARTITION BY id, rater) AS top FROM others),
refs AS (
  SELECT id, rater, own,
         CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(CASE WHEN n = top THEN p END) END AS ref
  FROM best GROUP BY id, rater, own),
rated AS (
  SELECT c.rater, c.polarity, r.ref FROM current_ratings c
  LEFT JOIN refs r ON r.id = c.id AND r.rater = c.rater)
SELECT rater, count(*) AS ratings, count(ref) AS compared,
       CASE WHEN count(ref) > 0 THEN count(*) FILTER (WHERE ref = polarity) / count(ref) END AS agreement
FROM rated GROUP BY rater
"""

# Every posts row with a row number, its body and whether the body has a word.
ROWS = f"""
rows AS (
  SELECT row_number() OVER () AS rid, *, {BODY} AS body FROM posts),
ok_rows AS (SELECT * FROM rows WHERE {HAS_WORD.format('body')})
"""

# Stop-word vote over the raw body tokens of ``ok_rows``; rid -> lang (or null).
VOTES = """
vote_tokens AS (
  SELECT rid, lower(unnest(regexp_extract_all(body, '[\\p{L}\\p{N}]+'))) AS term FROM ok_rows),
vote_counts AS (
  SELECT v.rid, s.lang, count(*) AS n
  FROM vote_tokens v JOIN (SELECT DISTINCT lang, term FROM stopwords) s ON s.term = v.term
  GROUP BY v.rid, s.lang),
votes AS (
  SELECT rid, arg_min(lang, (-n, lang)) AS lang FROM vote_counts GROUP BY rid)
"""

SUPPORTED = "(SELECT DISTINCT lang FROM lexicon)"


def _languages(fallback: str) -> str:
    return f"""
WITH {ROWS}, {VOTES},
langs AS (
  SELECT r.rid, r.id, r.shard, coalesce(v.lang, '{fallback}') AS lang
  FROM rows r LEFT JOIN votes v ON v.rid = r.rid)
"""


RESOLVE_LANGUAGE = _languages("und") + f"""
SELECT id, lang, lang IN {SUPPORTED} AS supported FROM langs
"""

FILTER_SUPPORTED_LANGUAGE = _languages("en") + f"""
SELECT id, lang, lang IN {SUPPORTED} AS kept FROM langs
"""

LANGUAGE_MIX_BY_SHARD = _languages("und") + f"""
SELECT shard, lang, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share,
       lang IN {SUPPORTED} AS supported
FROM langs GROUP BY shard, lang
"""

# Sentence scores of docs(rid, lang, body): one row per sentence with a token.
SENTENCE_SCORES = """
sentences AS (
  SELECT rid, lang, unnest(list_transform(list_filter(
           string_split_regex(regexp_replace(body, '[nN][''’][tT]', ' not', 'g'), '[.!?\\n]+'),
           lambda s: regexp_matches(s, '[\\p{L}\\p{N}]')), lambda s, i: {'i': i, 's': s})) AS x
  FROM docs),
numbered AS (
  SELECT rid, lang, x.i - 1 AS sentence,
         list_transform(regexp_extract_all(x.s, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS toks
  FROM sentences),
tokens AS (
  SELECT rid, lang, sentence, toks, generate_subscripts(toks, 1) AS pos FROM numbered),
neg_sets AS (SELECT lang, list(DISTINCT term) AS negs FROM negators GROUP BY lang),
signed AS (
  SELECT t.rid, t.sentence,
         CASE WHEN list_has_any(list_slice(t.toks, greatest(t.pos - 3, 1), t.pos - 1),
                                coalesce(n.negs, []))
              THEN -l.valence ELSE l.valence END AS s
  FROM tokens t
  JOIN (SELECT DISTINCT lang, term, valence FROM lexicon) l ON l.lang = t.lang AND l.term = t.toks[t.pos]
  LEFT JOIN neg_sets n ON n.lang = t.lang),
per_sentence AS (
  SELECT n.rid, n.sentence, count(s.s) AS hits, coalesce(sum(s.s), 0) AS v
  FROM numbered n LEFT JOIN signed s ON s.rid = n.rid AND s.sentence = n.sentence
  GROUP BY n.rid, n.sentence),
sentence_scores AS (
  SELECT rid, sentence, hits, v,
         CASE WHEN hits > 0 THEN CAST(round(1e6 * v / sqrt(v * v + 15)) AS BIGINT) END AS m
  FROM per_sentence),
doc_scores AS (
  SELECT rid, coalesce(sum(m) / (1e6 * count(m)), 0.0) AS score,
         coalesce(sum(abs(m)) / 1e6, 0.0) AS magnitude
  FROM sentence_scores GROUP BY rid)
"""

DOCUMENT_SENTIMENT = f"""
WITH {ROWS},
docs AS (SELECT rid, 'en' AS lang, body FROM ok_rows),
{SENTENCE_SCORES}
SELECT r.id, d.score, d.magnitude FROM ok_rows r JOIN doc_scores d ON d.rid = r.rid
"""

# Current version of each id for text work: newest crawl, ties to the smallest body.
CURRENT = f"""
current AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT *, {BODY} AS body FROM posts WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, body ASC NULLS LAST) = 1)
"""

SENTENCE_SENTIMENT = f"""
WITH {CURRENT},
docs AS (SELECT rid, 'en' AS lang, body FROM current WHERE {HAS_WORD.format('body')}),
{SENTENCE_SCORES}
SELECT c.id, CAST(s.sentence AS INT) AS sentence, CAST(s.hits AS INT) AS hits,
       CAST(s.v AS INT) AS v, s.m
FROM sentence_scores s JOIN current c ON c.rid = s.rid
"""

SPLIT_REJECTS = _languages("en").rstrip() + f""",
docs AS (SELECT l.rid, l.lang, r.body FROM langs l JOIN ok_rows r ON r.rid = l.rid
         WHERE l.lang IN {SUPPORTED}),
{SENTENCE_SCORES}
SELECT r.id,
       CASE WHEN NOT {HAS_WORD.format('r.body')} THEN 'empty_body'
            WHEN l.lang NOT IN {SUPPORTED} THEN 'unsupported_language' END AS error,
       d.score, d.magnitude
FROM rows r JOIN langs l ON l.rid = r.rid LEFT JOIN doc_scores d ON d.rid = r.rid
"""


# Kept gazetteer mentions of docs(rid, lang, body) (uses SENTENCE_SCORES' ``tokens``).
MENTIONS = """
grams AS (
  SELECT rid, sentence, pos, g.n, array_to_string(list_slice(toks, pos, pos + g.n - 1), ' ') AS gram
  FROM tokens, (VALUES (1), (2), (3)) g(n) WHERE pos + g.n - 1 <= len(toks)),
aliases AS (
  SELECT alias, arg_min(name, (-prior, name)) AS name
  FROM (SELECT lower(alias) AS alias, name, prior FROM gazetteer
        WHERE alias IS NOT NULL AND name IS NOT NULL)
  GROUP BY alias),
cands AS (SELECT g.rid, g.sentence, g.pos, g.n, a.name FROM grams g JOIN aliases a ON a.alias = g.gram),
kept AS (
  SELECT * FROM cands c WHERE NOT EXISTS (
    SELECT 1 FROM cands d WHERE d.rid = c.rid AND d.sentence = c.sentence AND d.n > c.n
                            AND d.pos <= c.pos AND d.pos + d.n > c.pos)),
entities AS (
  SELECT rid, name, count(*) AS mentions, min(sentence) AS first,
         sum(CASE WHEN sentence = 0 THEN 2 ELSE 1 END) AS weight
  FROM kept GROUP BY rid, name),
salience AS (
  SELECT rid, name, weight / sum(weight) OVER (PARTITION BY rid) AS salience FROM entities),
entity_scores AS (
  SELECT k.rid, k.name, coalesce(sum(s.m) / (1e6 * count(s.m)), 0.0) AS score,
         coalesce(sum(abs(s.m)) / 1e6, 0.0) AS magnitude
  FROM (SELECT DISTINCT rid, name, sentence FROM kept) k
  JOIN sentence_scores s ON s.rid = k.rid AND s.sentence = k.sentence
  GROUP BY k.rid, k.name),
links AS (
  SELECT name, first(map_extract_value(metadata, 'wikipedia_url')) AS wikipedia,
         first(map_extract_value(metadata, 'mid')) AS mid
  FROM gazetteer GROUP BY name)
"""

CURRENT_DOCS = f"""
WITH {CURRENT},
docs AS (SELECT rid, 'en' AS lang, body FROM current WHERE {HAS_WORD.format('body')}),
{SENTENCE_SCORES}, {MENTIONS}
"""

EXTRACT_ENTITIES = CURRENT_DOCS + """
SELECT c.id, e.name, CAST(e.mentions AS INT) AS mentions, CAST(e.first AS INT) AS first
FROM entities e JOIN current c ON c.rid = e.rid
"""

ENTITY_SALIENCE = CURRENT_DOCS + """
SELECT c.id, e.name, e.salience FROM salience e JOIN current c ON c.rid = e.rid
"""

ENTITY_SENTIMENT = CURRENT_DOCS + """
SELECT c.id, e.name, e.score, e.magnitude FROM entity_scores e JOIN current c ON c.rid = e.rid
"""

LINK_ENTITIES = CURRENT_DOCS + """
SELECT c.id, e.name, l.wikipedia, l.mid
FROM entities e JOIN current c ON c.rid = e.rid LEFT JOIN links l ON l.name = e.name
"""


# Latest versions scored with the detected language (fallback en); rejects left out.
SCORED = f"""
WITH latest AS (
  SELECT row_number() OVER () AS rid, *, {BODY} AS body FROM (
    SELECT * FROM posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, num_comments DESC,
                               ups DESC, selftext ASC NULLS LAST) = 1)),
ok_rows AS (SELECT * FROM latest WHERE {HAS_WORD.format('body')}),
{VOTES},
docs AS (
  SELECT o.rid, coalesce(v.lang, 'en') AS lang, o.body
  FROM ok_rows o LEFT JOIN votes v ON v.rid = o.rid
  WHERE coalesce(v.lang, 'en') IN {SUPPORTED}),
{SENTENCE_SCORES},
scored AS (
  SELECT l.id, l.shard, l.created_utc, l.community, l.author, l.num_comments, l.ups, l.over_18,
         strftime(make_timestamp(l.created_utc * 1000000), '%Y_%m') AS month,
         CAST(make_timestamp(l.created_utc * 1000000) AS DATE) AS day,
         d.score, d.magnitude
  FROM latest l JOIN doc_scores d ON d.rid = l.rid)
"""

COMMUNITY_SENTIMENT_MONTHLY = SCORED + """
SELECT community, month, count(*) AS posts, avg(score) AS mean_score, avg(magnitude) AS mean_magnitude,
       avg(CASE WHEN score > 0.05 THEN 1.0 ELSE 0.0 END) AS positive,
       avg(CASE WHEN score < -0.05 THEN 1.0 ELSE 0.0 END) AS negative
FROM scored GROUP BY community, month
"""

DAILY_SENTIMENT_TREND = SCORED + """,
daily AS (SELECT day, count(*) AS posts, sum(score) AS total FROM scored GROUP BY day),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM daily)
SELECT d.day, coalesce(y.posts, 0) AS posts, y.total / y.posts AS mean_score,
       (SELECT sum(total) / sum(posts) FROM daily w WHERE w.day BETWEEN d.day - 6 AND d.day) AS avg7
FROM days d LEFT JOIN daily y ON y.day = d.day
"""

MOST_NEGATIVE_POSTS_PER_COMMUNITY = SCORED + """
SELECT community, CAST(rank AS INT) AS rank, id, score, magnitude FROM (
  SELECT *, row_number() OVER (PARTITION BY community ORDER BY score, magnitude DESC, id) AS rank
  FROM scored WHERE score < 0)
WHERE rank <= 10
"""

CONTROVERSIAL_POSTS = SCORED + """
SELECT id, community, score, magnitude, num_comments FROM scored
WHERE magnitude >= 2.0 AND abs(score) <= 0.1
"""

AUTHOR_SENTIMENT_PROFILE = SCORED + """
SELECT author, count(*) AS posts, count(DISTINCT community) AS communities, avg(score) AS mean_score,
       avg(CASE WHEN score < -0.05 THEN 1.0 ELSE 0.0 END) AS negative_share,
       min(created_utc) AS first_post
FROM scored WHERE author <> '[deleted]' GROUP BY author
"""

SENTIMENT_VS_ENGAGEMENT = SCORED + """
SELECT band, over_18, count(*) AS posts, avg(num_comments) AS mean_comments, avg(ups) AS mean_ups,
       CAST(quantile_disc(num_comments, 0.5) AS BIGINT) AS median_comments
FROM (SELECT *, CASE WHEN magnitude = 0 THEN 'none' WHEN score < -0.05 THEN 'negative'
                     WHEN score > 0.05 THEN 'positive' ELSE 'neutral' END AS band FROM scored)
GROUP BY band, over_18
"""

EVALUATE_SCORER_AGAINST_RATINGS = SCORED + f""",
{CURRENT_RATINGS},
votes_r AS (SELECT id, polarity, count(*) AS n FROM current_ratings GROUP BY id, polarity),
ranked AS (SELECT *, max(n) OVER (PARTITION BY id) AS top FROM votes_r),
labels AS (
  SELECT id, max(CASE WHEN n = top THEN polarity END) AS label FROM ranked GROUP BY id
  HAVING count(*) FILTER (WHERE n = top) = 1),
pairs AS (
  SELECT CAST(l.label AS INT) AS label,
         CAST(CASE WHEN s.score > 0.05 THEN 1 WHEN s.score < -0.05 THEN -1 ELSE 0 END AS INT) AS predicted
  FROM labels l JOIN scored s ON s.id = l.id)
SELECT label, predicted, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM pairs GROUP BY label, predicted
"""

ENTITY_ROWS = CURRENT_DOCS + """,
entity_rows AS (
  SELECT c.id, strftime(make_timestamp(c.created_utc * 1000000), '%Y_%m') AS month, e.name,
         e.mentions, a.salience, s.score, s.magnitude
  FROM entities e JOIN current c ON c.rid = e.rid
  JOIN salience a ON a.rid = e.rid AND a.name = e.name
  JOIN entity_scores s ON s.rid = e.rid AND s.name = e.name)
"""

TOP_ENTITIES_BY_MONTH = ENTITY_ROWS + """
SELECT month, CAST(rank AS INT) AS rank, name, posts, mentions FROM (
  SELECT month, name, count(*) AS posts, CAST(sum(mentions) AS BIGINT) AS mentions,
         row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, sum(mentions) DESC, name) AS rank
  FROM entity_rows GROUP BY month, name)
WHERE rank <= 20
"""

ENTITY_SENTIMENT_BY_MONTH = ENTITY_ROWS + """
SELECT name, month, count(*) AS posts, sum(salience * score) / sum(salience) AS weighted_score,
       avg(magnitude) AS mean_magnitude
FROM entity_rows GROUP BY name, month
"""

ENTITY_COOCCURRENCE = ENTITY_ROWS + """,
counts AS (SELECT name, count(*) AS n FROM entity_rows GROUP BY name),
pairs AS (
  SELECT a.name AS a, b.name AS b, count(*) AS together
  FROM entity_rows a JOIN entity_rows b ON a.id = b.id AND a.name < b.name
  GROUP BY a.name, b.name HAVING count(*) >= 3)
SELECT p.a, p.b, p.together, ca.n AS a_posts, cb.n AS b_posts,
       p.together / (ca.n + cb.n - p.together) AS jaccard
FROM pairs p JOIN counts ca ON ca.name = p.a JOIN counts cb ON cb.name = p.b
"""

LEXICON_COVERAGE = _languages("und").rstrip() + f""",
toks AS (
  SELECT l.lang, lower(unnest(regexp_extract_all(r.body, '[\\p{{L}}\\p{{N}}]+'))) AS term
  FROM langs l JOIN ok_rows r ON r.rid = l.rid),
per AS (SELECT lang, term, count(*) AS occurrences FROM toks GROUP BY lang, term),
flagged AS (
  SELECT p.*, x.term IS NOT NULL AS covered, s.term IS NOT NULL AS stop
  FROM per p
  LEFT JOIN (SELECT DISTINCT lang, term FROM lexicon) x ON x.lang = p.lang AND x.term = p.term
  LEFT JOIN (SELECT DISTINCT lang, term FROM stopwords) s ON s.lang = p.lang AND s.term = p.term),
shares AS (
  SELECT lang, sum(CASE WHEN covered THEN occurrences ELSE 0 END) / sum(occurrences) AS share
  FROM flagged GROUP BY lang)
SELECT lang, term, occurrences, share FROM (
  SELECT f.lang, f.term, f.occurrences, s.share,
         row_number() OVER (PARTITION BY f.lang ORDER BY f.occurrences DESC, f.term) AS r
  FROM flagged f JOIN shares s ON s.lang = f.lang WHERE NOT f.covered AND NOT f.stop)
WHERE r <= 50
"""


LATEST_ROWS = f"""
latest AS (
  SELECT row_number() OVER () AS rid, *, {BODY} AS body FROM (
    SELECT * FROM posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, num_comments DESC,
                               ups DESC, selftext ASC NULLS LAST, shard, title ASC NULLS LAST) = 1))
"""

UPSERT_POST_SENTIMENT = f"""
WITH {LATEST_ROWS},
docs AS (SELECT rid, 'en' AS lang, body FROM latest WHERE {HAS_WORD.format('body')}),
{SENTENCE_SCORES}
SELECT l.id, l.shard, l.retrieved_on, d.score, d.magnitude FROM latest l LEFT JOIN doc_scores d ON d.rid = l.rid
"""

RETRY_REJECTED_POSTS = f"""
WITH candidates AS (
  SELECT DISTINCT id FROM prior_rejects
  WHERE error = 'model_error' AND id IS NOT NULL
    AND id NOT IN (SELECT id FROM scored_ids WHERE id IS NOT NULL)),
{LATEST_ROWS.replace("WHERE id IS NOT NULL", "WHERE id IN (SELECT id FROM candidates)")},
ok_rows AS (SELECT * FROM latest WHERE {HAS_WORD.format('body')}),
{VOTES},
langs AS (SELECT o.rid, coalesce(v.lang, 'en') AS lang FROM ok_rows o LEFT JOIN votes v ON v.rid = o.rid),
docs AS (SELECT o.rid, l.lang, o.body FROM ok_rows o JOIN langs l ON l.rid = o.rid
         WHERE l.lang IN {SUPPORTED}),
{SENTENCE_SCORES}
SELECT l.id,
       CASE WHEN NOT {HAS_WORD.format('l.body')} THEN 'empty_body'
            WHEN g.lang NOT IN {SUPPORTED} THEN 'unsupported_language' END AS error,
       d.score, d.magnitude
FROM latest l LEFT JOIN langs g ON g.rid = l.rid LEFT JOIN doc_scores d ON d.rid = l.rid
"""

# Post-level scores written by the monthly jobs (their entity lists are empty).
MONTH_ROWS = f"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, *, {BODY} AS body FROM posts WHERE {{where}}),
ok_rows AS (SELECT * FROM rows WHERE {HAS_WORD.format('body')}),
{VOTES},
docs AS (
  SELECT o.rid, coalesce(v.lang, 'en') AS lang, o.body
  FROM ok_rows o LEFT JOIN votes v ON v.rid = o.rid
  WHERE coalesce(v.lang, 'en') IN {SUPPORTED}),
{SENTENCE_SCORES}
SELECT r.id, d.score, d.magnitude FROM rows r JOIN doc_scores d ON d.rid = r.rid
"""

# Unscored, unrejected rows of April 2017 (the default month; fewer than the default cap).
BACKFILL_SENTIMENT_SCORES = MONTH_ROWS.replace("{where}", """shard = '2017_04'
    AND id NOT IN (SELECT id FROM scored_ids WHERE id IS NOT NULL)
    AND id NOT IN (SELECT id FROM prior_rejects WHERE id IS NOT NULL)""")

REBUILD_SHARD_SENTIMENT_SCORES = MONTH_ROWS.replace("{where}", "shard = '2017_04'")


UNSCORED_MONTH_SENTIMENT = f"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, *, {BODY} AS body FROM posts p
  WHERE shard = '2017_04' AND NOT EXISTS (SELECT 1 FROM scored_ids s WHERE s.id = p.id)),
ok_rows AS (SELECT * FROM rows WHERE {HAS_WORD.format('body')}),
docs AS (SELECT rid, 'en' AS lang, body FROM ok_rows),
{SENTENCE_SCORES}
SELECT r.id, d.score, d.magnitude FROM ok_rows r JOIN doc_scores d ON d.rid = r.rid
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {
        "read_shard": READ_SHARD,
        "read_shard_wildcard": READ_SHARD_WILDCARD,
        "read_query": READ_SHARD,
        "project_posts": PROJECT_POSTS,
        "compose_body": COMPOSE_BODY,
        "skip_processed": SKIP_PROCESSED,
        "limit_batch": LIMIT_BATCH,
        "newest_first": NEWEST_FIRST,
        "latest_post_version": LATEST_POST_VERSION,
        "duplicate_posts_report": DUPLICATE_POSTS_REPORT,
        "late_loaded_posts": LATE_LOADED_POSTS,
        "backlog_by_shard": BACKLOG_BY_SHARD,
        "audit_scored_ids": AUDIT_SCORED_IDS,
        "reject_summary": REJECT_SUMMARY,
        "gazetteer_ambiguity": GAZETTEER_AMBIGUITY,
        "rating_consensus": RATING_CONSENSUS,
        "rater_accuracy": RATER_ACCURACY,
        "resolve_language": RESOLVE_LANGUAGE,
        "filter_supported_language": FILTER_SUPPORTED_LANGUAGE,
        "language_mix_by_shard": LANGUAGE_MIX_BY_SHARD,
        "document_sentiment": DOCUMENT_SENTIMENT,
        "sentence_sentiment": SENTENCE_SENTIMENT,
        "split_rejects": SPLIT_REJECTS,
        "extract_entities": EXTRACT_ENTITIES,
        "entity_salience": ENTITY_SALIENCE,
        "entity_sentiment": ENTITY_SENTIMENT,
        "link_entities": LINK_ENTITIES,
        "community_sentiment_monthly": COMMUNITY_SENTIMENT_MONTHLY,
        "daily_sentiment_trend": DAILY_SENTIMENT_TREND,
        "most_negative_posts_per_community": MOST_NEGATIVE_POSTS_PER_COMMUNITY,
        "controversial_posts": CONTROVERSIAL_POSTS,
        "author_sentiment_profile": AUTHOR_SENTIMENT_PROFILE,
        "sentiment_vs_engagement": SENTIMENT_VS_ENGAGEMENT,
        "evaluate_scorer_against_ratings": EVALUATE_SCORER_AGAINST_RATINGS,
        "top_entities_by_month": TOP_ENTITIES_BY_MONTH,
        "entity_sentiment_by_month": ENTITY_SENTIMENT_BY_MONTH,
        "entity_cooccurrence": ENTITY_COOCCURRENCE,
        "lexicon_coverage": LEXICON_COVERAGE,
        "upsert_post_sentiment": UPSERT_POST_SENTIMENT,
        "retry_rejected_posts": RETRY_REJECTED_POSTS,
        "unscored_month_sentiment": UNSCORED_MONTH_SENTIMENT,
    }
