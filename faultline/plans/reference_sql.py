"""Reference SQL (DuckDB dialect) stating what the store and raw-table queries return.

These are independent restatements used to check the Spark jobs: each reads
the tables as views named after them.  ``HEAD`` below is the message head
(lower-cased, cut at the two characters backslash + n).
"""

_HEAD = "split_part(lower(message), chr(92) || 'n', 1)"
_SUBJECT = "split_part(lower(message), chr(10), 1)"
_REPORT = f"coalesce(contains({_HEAD}, 'fi') OR contains({_HEAD}, 'close') OR contains({_HEAD}, 'revert'), false)"
_EXPORT = f"coalesce(contains({_HEAD}, 'fix') OR contains({_HEAD}, 'close') OR contains({_HEAD}, 'revert'), false)"
_STOP = (
    "'a','and','be','by','for','from','have','i','in','is','of','on','remove','stories','t','that','the','this','to','user'"
)
# committed_at (RFC 3339, 'Z' or +hh:mm / -hh:mm) to a UTC timestamp.
_UTC = (
    "(CAST(replace(substr(committed_at, 1, 19), 'T', ' ') AS TIMESTAMP) - "
    "(CASE WHEN upper(right(committed_at, 1)) = 'Z' THEN 0 ELSE "
    "(CASE WHEN substr(right(committed_at, 6), 1, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr(right(committed_at, 6), 2, 2) AS INTEGER) * 3600 + CAST(right(committed_at, 2) AS INTEGER) * 60) END) "
    "* INTERVAL 1 SECOND)"
)

_FILE_FLAGS = f"""
flags AS (
  SELECT repo, hash, bool_or({_REPORT}) AS report_fix, bool_or({_EXPORT}) AS export_fix
  FROM commits GROUP BY repo, hash),
files AS (SELECT DISTINCT repo, commit_hash AS hash, name AS filename FROM file_paths),
joined AS (SELECT f.repo, f.hash, f.filename, g.report_fix, g.export_fix
           FROM files f JOIN flags g ON f.repo = g.repo AND f.hash = g.hash)
"""

BUGSPOTS_SQL = f"""
WITH {_FILE_FLAGS},
counts AS (
  SELECT repo, filename, count(*) FILTER (WHERE report_fix) AS fixes_count, count(*) AS all_count
  FROM joined GROUP BY repo, filename)
SELECT repo, filename, fixes_count, all_count,
       CAST(fixes_count / all_count AS FLOAT) AS bug_spot_likelihood
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS rn
      FROM counts WHERE fixes_count >= 1)
WHERE rn <= 10
"""

BUGSPOTS_ALL_FILES_SQL = f"""
WITH {_FILE_FLAGS},
counts AS (
  SELECT repo, filename, count(*) FILTER (WHERE report_fix) AS fixes_count, count(*) AS all_count
  FROM joined GROUP BY repo, filename)
SELECT repo, filename, fixes_count, all_count,
       CAST(fixes_count / all_count AS FLOAT) AS bug_spot_likelihood,
       CAST(row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS INTEGER) AS rank
FROM counts WHERE fixes_count >= 1
"""

FILE_COMMIT_COUNTS_SQL = f"""
WITH {_FILE_FLAGS},
counts AS (
  SELECT repo, filename, count(*) AS all_count,
         count(*) FILTER (WHERE report_fix) AS report_fixes,
         count(*) FILTER (WHERE export_fix) AS export_fixes
  FROM joined GROUP BY repo, filename)
SELECT repo, filename, all_count, report_fixes, export_fixes,
       CAST(report_fixes / all_count AS FLOAT) AS report_score,
       CASE WHEN export_fixes > 0 THEN CAST(export_fixes / all_count AS FLOAT) END AS export_score
FROM counts
"""

EXPORT_ROWS_SQL = f"""
WITH {_FILE_FLAGS},
scores AS (
  SELECT repo, filename,
         CASE WHEN count(*) FILTER (WHERE export_fix) > 0
              THEN CAST(count(*) FILTER (WHERE export_fix) / count(*) AS FLOAT) END AS bug_spot_likelihood
  FROM joined GROUP BY repo, filename),
rows AS (
  SELECT DISTINCT f.repo, f.filename, c.message, c.author_email, c.hash, s.bug_spot_likelihood, c.commit_timestamp
  FROM files f JOIN commits c ON f.repo = c.repo AND f.hash = c.hash
  JOIN scores s ON s.repo = f.repo AND s.filename = f.filename)
SELECT repo,
       row_number() OVER (PARTITION BY repo ORDER BY filename, commit_timestamp DESC, hash) AS position,
       filename, message, author_email, hash, bug_spot_likelihood, commit_timestamp
FROM rows
"""

FIX_COMMIT_FILES_SQL = f"""
WITH {_FILE_FLAGS}
SELECT repo, hash, filename FROM joined WHERE report_fix
"""

COMMIT_FIX_FLAGS_SQL = f"""
SELECT repo, hash, any_value({_HEAD}) AS head, bool_or({_REPORT}) AS report_fix, bool_or({_EXPORT}) AS export_fix
FROM commits GROUP BY repo, hash
"""

_WORDS = f"""
words AS (
  SELECT repo, hash, unnest(regexp_extract_all({{text}}, '[a-z]+')) AS word
  FROM commits WHERE message IS NOT NULL)
"""

WORD_FREQUENCY_SQL = f"""
WITH {_WORDS.format(text=_HEAD)}
SELECT repo, word, count(*) AS frequency FROM words WHERE word <> '' GROUP BY repo, word
"""

MESSAGE_WORDS_SQL = f"""
SELECT repo, hash, CAST(position AS INTEGER) AS position, word FROM (
  SELECT repo, hash, unnest(regexp_extract_all({_HEAD}, '[a-z]+')) AS word,
         unnest(generate_series(1, len(regexp_extract_all({_HEAD}, '[a-z]+')))) AS position
  FROM commits WHERE message IS NOT NULL)
"""

_TOP_TAGS = """
WITH {words}
SELECT repo, word, frequency FROM (
  SELECT repo, word, frequency,
         row_number() OVER (PARTITION BY repo ORDER BY frequency DESC, word) AS rn
  FROM (SELECT repo, word, count(*) AS frequency FROM words GROUP BY repo, word)
  WHERE frequency > 10 AND word NOT IN ({stop}))
WHERE rn <= 10
"""

TOP_TAGS_SQL = _TOP_TAGS.format(words=_WORDS.format(text=_HEAD), stop=_STOP)
SUBJECT_TAGS_SQL = _TOP_TAGS.format(words=_WORDS.format(text=_SUBJECT), stop=_STOP)

GLOBAL_TOP_TAGS_SQL = f"""
WITH {_WORDS.format(text=_HEAD)}
SELECT word, count(*) AS frequency FROM words GROUP BY word
HAVING count(*) > 10 AND word NOT IN ({_STOP})
ORDER BY frequency DESC, word LIMIT 10
"""

COMMIT_COUNT_SQL = """
SELECT r.repo, coalesce(c.n, 0) AS commit_count
FROM (SELECT repo FROM repositories UNION SELECT repo FROM commits) r
LEFT JOIN (SELECT repo, count(DISTINCT hash) AS n FROM commits GROUP BY repo) c ON c.repo = r.repo
"""

FILES_PER_COMMIT_SQL = """
SELECT c.repo, c.hash, count(DISTINCT f.name) AS file_count
FROM (SELECT DISTINCT repo, hash FROM commits) c
LEFT JOIN file_paths f ON f.repo = c.repo AND f.commit_hash = c.hash
GROUP BY c.repo, c.hash
"""

DISTINCT_COLLABORATORS_SQL = """
SELECT repo, name, email, count(*) AS appearances FROM collaborators GROUP BY repo, name, email
"""

AUTHOR_COMMIT_COUNTS_SQL = f"""
WITH flags AS (SELECT repo, hash, bool_or({_REPORT}) AS r, bool_or({_EXPORT}) AS e FROM commits GROUP BY repo, hash),
pairs AS (SELECT DISTINCT repo, author_email, hash FROM commits)
SELECT p.repo, p.author_email, count(*) AS commits,
       count(*) FILTER (WHERE f.r) AS report_fixes, count(*) FILTER (WHERE f.e) AS export_fixes
FROM pairs p JOIN flags f ON f.repo = p.repo AND f.hash = p.hash
GROUP BY p.repo, p.author_email
"""

FILE_OWNERS_SQL = """
WITH files AS (SELECT DISTINCT f.repo, f.commit_hash AS hash, f.name AS filename
               FROM file_paths f JOIN (SELECT DISTINCT repo, hash FROM commits) c
                 ON c.repo = f.repo AND c.hash = f.commit_hash),
totals AS (SELECT repo, filename, count(*) AS all_count FROM files GROUP BY repo, filename),
authors AS (SELECT DISTINCT repo, hash, author_email FROM commits WHERE author_email IS NOT NULL),
per_author AS (SELECT f.repo, f.filename, a.author_email, count(*) AS author_commits
               FROM files f JOIN authors a ON a.repo = f.repo AND a.hash = f.hash
               GROUP BY f.repo, f.filename, a.author_email),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo, filename
                                             ORDER BY author_commits DESC, author_email) AS INTEGER) AS rank
           FROM per_author)
SELECT r.repo, r.filename, r.rank, r.author_email, r.author_commits, t.all_count,
       CAST(r.author_commits AS DOUBLE) / t.all_count AS share
FROM ranked r JOIN totals t ON t.repo = r.repo AND t.filename = r.filename
WHERE r.rank <= 3
"""

MONTHLY_FIX_RATE_SQL = f"""
WITH flags AS (SELECT repo, hash, bool_or({_EXPORT}) AS e FROM commits GROUP BY repo, hash),
months AS (SELECT DISTINCT repo, hash, CAST(date_trunc('month', commit_timestamp) AS DATE) AS month
           FROM commits WHERE commit_timestamp IS NOT NULL)
SELECT m.repo, m.month, count(*) AS commits, count(*) FILTER (WHERE f.e) AS export_fixes,
       CAST(count(*) FILTER (WHERE f.e) AS DOUBLE) / count(*) AS fix_share
FROM months m JOIN flags f ON f.repo = m.repo AND f.hash = m.hash
GROUP BY m.repo, m.month
"""

REPOSITORY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT repo, count(DISTINCT hash) AS commits,
         count(DISTINCT hash) FILTER (WHERE {_EXPORT}) AS any_fix_rows,
         min(commit_timestamp) AS first_commit, max(commit_timestamp) AS last_commit
  FROM commits GROUP BY repo),
fx AS (SELECT repo, count(*) FILTER (WHERE e) AS export_fix_commits
       FROM (SELECT repo, hash, bool_or({_EXPORT}) AS e FROM commits GROUP BY repo, hash) GROUP BY repo),
f AS (SELECT repo, count(DISTINCT name) AS files FROM file_paths GROUP BY repo),
p AS (SELECT repo, count(*) AS people FROM (SELECT DISTINCT repo, name, email FROM collaborators
      WHERE name IS NOT NULL AND email IS NOT NULL) GROUP BY repo)
SELECT c.repo, c.commits, coalesce(f.files, 0) AS files, fx.export_fix_commits,
       coalesce(p.people, 0) AS people, c.first_commit, c.last_commit
FROM c JOIN fx ON fx.repo = c.repo LEFT JOIN f ON f.repo = c.repo LEFT JOIN p ON p.repo = c.repo
"""

_ORPHANS = """
orphans AS (SELECT f.* FROM file_paths f
            WHERE NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo = f.repo AND c.hash = f.commit_hash))
"""

INCOMPLETE_LOADS_SQL = f"""
WITH {_ORPHANS}
SELECT o.repo, count(*) AS orphan_file_rows, count(DISTINCT o.commit_hash) AS orphan_commits,
       coalesce(max(s.n), 0) AS stored_commits
FROM orphans o LEFT JOIN (SELECT repo, count(DISTINCT hash) AS n FROM commits GROUP BY repo) s ON s.repo = o.repo
GROUP BY o.repo
"""

PENDING_REPOSITORIES_SQL = f"""
WITH {_ORPHANS}
SELECT repo, CASE WHEN repo NOT IN (SELECT repo FROM commits) THEN 'empty' ELSE 'incomplete' END AS reason
FROM repositories
WHERE repo NOT IN (SELECT repo FROM commits) OR repo IN (SELECT repo FROM orphans)
"""

STORE_VALIDATION_SQL = """
WITH repos AS (SELECT repo FROM commits UNION SELECT repo FROM file_paths UNION SELECT repo FROM collaborators),
c AS (SELECT repo, count(*) AS commit_rows, count(DISTINCT hash) AS distinct_commits FROM commits GROUP BY repo),
f AS (SELECT repo, sum(n - 1) AS repeated_file_rows
      FROM (SELECT repo, commit_hash, name, count(*) AS n FROM file_paths GROUP BY ALL) GROUP BY repo),
nf AS (SELECT repo, count(*) AS commits_without_files FROM (SELECT DISTINCT repo, hash FROM commits) c
       WHERE NOT EXISTS (SELECT 1 FROM file_paths f WHERE f.repo = c.repo AND f.commit_hash = c.hash) GROUP BY repo),
p AS (SELECT repo, count(*) AS collaborator_rows FROM collaborators GROUP BY repo)
SELECT r.repo, coalesce(commit_rows, 0) AS commit_rows, coalesce(distinct_commits, 0) AS distinct_commits,
       CAST(coalesce(repeated_file_rows, 0) AS BIGINT) AS repeated_file_rows,
       coalesce(commits_without_files, 0) AS commits_without_files, coalesce(collaborator_rows, 0) AS collaborator_rows
FROM repos r LEFT JOIN c USING (repo) LEFT JOIN f USING (repo) LEFT JOIN nf USING (repo) LEFT JOIN p USING (repo)
"""

_HEADS = """
heads AS (
  SELECT repo, ref, hash FROM (
    SELECT r.repo, g.ref, g.hash,
           row_number() OVER (PARTITION BY r.repo ORDER BY
             CASE WHEN g.ref = 'refs/heads/' || coalesce(r.branch, 'main') THEN 0 ELSE 1 END) AS rn
    FROM repositories r JOIN git_refs g ON g.repo = r.repo
     AND g.ref IN ('refs/heads/' || coalesce(r.branch, 'main'), 'refs/heads/master'))
  WHERE rn = 1)
"""

BRANCH_HEADS_SQL = f"WITH {_HEADS} SELECT repo, ref, hash FROM heads"

UNRESOLVED_REPOSITORIES_SQL = f"""
WITH {_HEADS}
SELECT r.repo, coalesce(r.branch, 'main') AS wanted,
       (SELECT count(*) FROM git_refs g WHERE g.repo = r.repo) AS other_refs
FROM repositories r WHERE r.repo NOT IN (SELECT repo FROM heads)
"""

_REACH = f"""
{_HEADS},
edges AS (SELECT DISTINCT repo, hash, parent_hash FROM commit_parents),
walk AS (
  SELECT repo, hash, 0 AS depth FROM heads
  UNION
  SELECT e.repo, e.parent_hash, w.depth + 1 FROM walk w JOIN edges e ON e.repo = w.repo AND e.hash = w.hash
  WHERE w.depth < 100000),
reach AS (
  SELECT repo, hash, CAST(min(depth) AS INTEGER) AS depth FROM walk
  WHERE (repo, hash) IN (SELECT repo, hash FROM commit_log) GROUP BY repo, hash)
"""

COMMIT_RECORDS_SQL = f"""
SELECT repo, hash, any_value(author_email) AS author_email, any_value(committer_email) AS committer_email,
       any_value(mergeTag) AS mergeTag, any_value(message) AS message, any_value({_UTC}) AS commit_timestamp
FROM commit_log GROUP BY repo, hash
"""

COLLABORATOR_ROWS_SQL = """
WITH c AS (SELECT DISTINCT ON (repo, hash) * FROM commit_log)
SELECT repo, hash, 'author' AS role, author_name AS name, author_email AS email FROM c
UNION ALL
SELECT repo, hash, 'committer' AS role, committer_name AS name, committer_email AS email FROM c
"""

MISSING_PARENTS_SQL = """
SELECT DISTINCT p.repo, p.hash, p.parent_hash, p.parent_index,
       EXISTS (SELECT 1 FROM commit_log c WHERE c.repo = p.repo AND c.hash = p.hash) AS child_known
FROM commit_parents p
WHERE NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.repo = p.repo AND c.hash = p.parent_hash)
"""

DANGLING_REFS_SQL = """
SELECT DISTINCT repo, ref, hash FROM git_refs g
WHERE NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.repo = g.repo AND c.hash = g.hash)
"""

CLOCK_SKEW_COMMITS_SQL = f"""
WITH t AS (SELECT repo, hash, epoch(any_value({_UTC})) AS ts FROM commit_log GROUP BY repo, hash),
e AS (SELECT DISTINCT repo, hash, parent_hash FROM commit_parents)
SELECT e.repo, e.hash, e.parent_hash, CAST(p.ts - c.ts AS BIGINT) AS skew_seconds
FROM e JOIN t c ON c.repo = e.repo AND c.hash = e.hash JOIN t p ON p.repo = e.repo AND p.hash = e.parent_hash
WHERE c.ts < p.ts
"""

MISSING_TREES_SQL = """
WITH refs AS (
  SELECT repo, tree_hash, bool_or(c) AS c, bool_or(t) AS t FROM (
    SELECT repo, tree_hash, true AS c, false AS t FROM commit_log
    UNION ALL
    SELECT repo, object_hash, false, true FROM tree_entries WHERE kind = 'tree') GROUP BY repo, tree_hash)
SELECT repo, tree_hash, CASE WHEN c AND t THEN 'both' WHEN c THEN 'commit' ELSE 'tree' END AS referenced_by
FROM refs r WHERE NOT EXISTS (SELECT 1 FROM tree_entries e WHERE e.repo = r.repo AND e.tree_hash = r.tree_hash)
"""

COMMIT_LOG_VALIDATION_SQL = """
WITH x AS (SELECT repo, count(*) AS rows, count(DISTINCT hash) AS distinct_commits,
             count(*) FILTER (WHERE NOT regexp_full_match(coalesce(hash, ''), '[0-9a-f]{40}')
                  OR NOT regexp_full_match(coalesce(committed_at, ''),
                         '\\d{4}-\\d{2}-\\d{2}[Tt]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?([Zz]|[+-]\\d{2}:\\d{2})')
                  OR tree_hash IS NULL) AS invalid_rows
      FROM commit_log GROUP BY repo),
d AS (SELECT repo, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM commit_log) GROUP BY repo)
SELECT x.repo, x.rows, x.distinct_commits, x.rows - d.distinct_rows AS repeated_rows, x.invalid_rows
FROM x JOIN d USING (repo)
"""

REACHABLE_COMMITS_SQL = f"WITH RECURSIVE {_REACH.strip()} SELECT repo, hash, depth FROM reach"

RECENT_COMMITS_SQL = f"""
WITH RECURSIVE {_REACH.strip()},
t AS (SELECT repo, hash, any_value({_UTC}) AS commit_timestamp FROM commit_log GROUP BY repo, hash)
SELECT repo, hash, commit_timestamp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT r.repo, r.hash, t.commit_timestamp,
         row_number() OVER (PARTITION BY r.repo ORDER BY t.commit_timestamp DESC, r.hash) AS rank
  FROM reach r JOIN t ON t.repo = r.repo AND t.hash = r.hash)
WHERE rank <= 1000
"""

_SNAPSHOT = """
commits0 AS (SELECT DISTINCT repo, hash, tree_hash FROM commit_log),
flat AS (
  SELECT repo, tree_hash AS root, tree_hash AS cur, '' AS prefix FROM (SELECT DISTINCT repo, tree_hash FROM commits0)
  UNION ALL
  SELECT f.repo, f.root, e.object_hash, f.prefix || e.entry_name || '/'
  FROM flat f JOIN tree_entries e ON e.repo = f.repo AND e.tree_hash = f.cur AND e.kind = 'tree'),
files AS (
  SELECT f.repo, f.root, f.prefix || e.entry_name AS name, e.object_hash
  FROM flat f JOIN tree_entries e ON e.repo = f.repo AND e.tree_hash = f.cur AND e.kind = 'blob'),
snapshot AS (
  SELECT c.repo, c.hash AS commit_hash, s.name, s.object_hash
  FROM commits0 c JOIN files s ON s.repo = c.repo AND s.root = c.tree_hash)
"""

FILE_SNAPSHOT_SQL = f"WITH RECURSIVE {_SNAPSHOT.strip()} SELECT DISTINCT repo, commit_hash, name FROM snapshot"

_CHANGED = f"""
{_SNAPSHOT.strip()},
parents0 AS (SELECT DISTINCT repo, hash, parent_index, parent_hash FROM commit_parents),
single AS (
  SELECT c.repo, c.hash,
         (SELECT p.parent_hash FROM parents0 p WHERE p.repo = c.repo AND p.hash = c.hash AND p.parent_index = 0
          AND p.parent_hash IN (SELECT hash FROM commit_log l WHERE l.repo = c.repo) LIMIT 1) AS p0
  FROM commits0 c
  WHERE (SELECT count(*) FROM parents0 p WHERE p.repo = c.repo AND p.hash = c.hash) <= 1),
new_side AS (SELECT s.repo, s.commit_hash, s.name, s.object_hash FROM snapshot s
             JOIN single c ON c.repo = s.repo AND c.hash = s.commit_hash),
old_side AS (SELECT c.repo, c.hash AS commit_hash, s.name, s.object_hash FROM single c
             JOIN snapshot s ON s.repo = c.repo AND s.commit_hash = c.p0),
changed AS (
  SELECT coalesce(n.repo, o.repo) AS repo, coalesce(n.commit_hash, o.commit_hash) AS commit_hash,
         coalesce(n.name, o.name) AS name,
         CASE WHEN o.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'deleted' ELSE 'modified' END AS change
  FROM new_side n FULL OUTER JOIN old_side o
    ON n.repo = o.repo AND n.commit_hash = o.commit_hash AND n.name = o.name
  WHERE n.name IS NULL OR o.name IS NULL OR n.object_hash <> o.object_hash)
"""

CHANGED_FILES_SQL = f"WITH RECURSIVE {_CHANGED.strip()} SELECT repo, commit_hash, name, change FROM changed"

COMMIT_CHANGE_COUNTS_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()}
SELECT s.repo, s.hash,
       count(*) FILTER (WHERE x.change = 'added') AS added,
       count(*) FILTER (WHERE x.change = 'modified') AS modified,
       count(*) FILTER (WHERE x.change = 'deleted') AS deleted
FROM single s LEFT JOIN changed x ON x.repo = s.repo AND x.commit_hash = s.hash
GROUP BY s.repo, s.hash
"""

FILE_CHURN_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()},
t AS (SELECT repo, hash, any_value({_UTC}) AS ts FROM commit_log GROUP BY repo, hash)
SELECT x.repo, x.name AS filename, count(*) AS commits,
       count(*) FILTER (WHERE change = 'added') AS adds,
       count(*) FILTER (WHERE change = 'modified') AS modifies,
       count(*) FILTER (WHERE change = 'deleted') AS deletes,
       max(t.ts) AS last_changed
FROM changed x JOIN t ON t.repo = x.repo AND t.hash = x.commit_hash
GROUP BY x.repo, x.name
"""

CO_CHANGED_FILES_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()},
d AS (SELECT DISTINCT repo, commit_hash, name FROM changed)
SELECT a.repo, a.name AS file_a, b.name AS file_b, count(*) AS co_commits
FROM d a JOIN d b ON a.repo = b.repo AND a.commit_hash = b.commit_hash AND a.name < b.name
GROUP BY a.repo, a.name, b.name HAVING count(*) >= 2
"""

_WORD_FIX = (
    f"coalesce(len(list_intersect(regexp_extract_all({_SUBJECT}, '[a-z]+'), "
    "['fix','fixes','fixed','close','closes','closed','revert','reverts','reverted'])) > 0, false)"
)

BUGSPOTS_CHANGED_FILES_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()},
flags AS (SELECT repo, hash, bool_or({_WORD_FIX}) AS is_fix FROM commit_log GROUP BY repo, hash),
d AS (SELECT DISTINCT repo, commit_hash, name FROM changed),
counts AS (
  SELECT d.repo, d.name AS filename, count(*) FILTER (WHERE f.is_fix) AS fixes_count, count(*) AS all_count
  FROM d JOIN flags f ON f.repo = d.repo AND f.hash = d.commit_hash GROUP BY d.repo, d.name)
SELECT repo, filename, fixes_count, all_count, CAST(fixes_count / all_count AS FLOAT) AS bug_spot_likelihood
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS rn
      FROM counts WHERE fixes_count >= 1)
WHERE rn <= 10
"""

EXPORT_ROWS_CHANGED_FILES_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()},
c AS (SELECT DISTINCT ON (repo, hash) repo, hash, message, author_email, {_UTC} AS commit_timestamp,
             {_WORD_FIX} AS is_fix FROM commit_log),
d AS (SELECT DISTINCT repo, commit_hash AS hash, name AS filename FROM changed),
scores AS (
  SELECT d.repo, d.filename,
         CASE WHEN count(*) FILTER (WHERE c.is_fix) > 0
              THEN CAST(count(*) FILTER (WHERE c.is_fix) / count(*) AS FLOAT) END AS bug_spot_likelihood
  FROM d JOIN c ON c.repo = d.repo AND c.hash = d.hash GROUP BY d.repo, d.filename)
SELECT d.repo,
       row_number() OVER (PARTITION BY d.repo ORDER BY d.filename, c.commit_timestamp DESC, d.hash) AS position,
       d.filename, c.message, c.author_email, d.hash, s.bug_spot_likelihood, c.commit_timestamp
FROM d JOIN c ON c.repo = d.repo AND c.hash = d.hash
JOIN scores s ON s.repo = d.repo AND s.filename = d.filename
"""

CUSTOM_KEYWORD_BUGSPOTS_SQL = f"""
WITH flags AS (
  SELECT repo, hash, bool_or(coalesce(len(list_intersect(regexp_extract_all({_SUBJECT}, '[a-z]+'),
                                      ['bug','fix','fixes','hotfix'])) > 0, false)) AS is_fix
  FROM commits GROUP BY repo, hash),
files AS (SELECT DISTINCT repo, commit_hash AS hash, name AS filename FROM file_paths),
counts AS (
  SELECT f.repo, f.filename, count(*) FILTER (WHERE g.is_fix) AS fixes_count, count(*) AS all_count
  FROM files f JOIN flags g ON f.repo = g.repo AND f.hash = g.hash GROUP BY f.repo, f.filename)
SELECT repo, filename, fixes_count, all_count, CAST(fixes_count / all_count AS FLOAT) AS bug_spot_likelihood
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS rn
      FROM counts WHERE fixes_count >= 1)
WHERE rn <= 10
"""

_RECORDS = f"""
records AS (
  SELECT repo, hash, any_value(author_email) AS author_email, any_value(committer_email) AS committer_email,
         any_value(mergeTag) AS mergeTag, any_value(message) AS message, any_value({_UTC}) AS commit_timestamp
  FROM commit_log GROUP BY repo, hash)
"""

_LOADED = f"""
{_REACH.strip()},
{_ORPHANS.strip()},
{_RECORDS.strip()},
pending AS (SELECT repo FROM repositories
            WHERE repo NOT IN (SELECT repo FROM commits) OR repo IN (SELECT repo FROM orphans)),
kept AS (
  SELECT repo, hash FROM (
    SELECT r.repo, r.hash, row_number() OVER (PARTITION BY r.repo ORDER BY c.commit_timestamp DESC, r.hash) AS rn
    FROM reach r JOIN records c ON c.repo = r.repo AND c.hash = r.hash
    WHERE r.repo IN (SELECT repo FROM pending))
  WHERE rn <= 1000),
new_commits AS (SELECT c.* FROM records c JOIN kept k ON k.repo = c.repo AND k.hash = c.hash)
"""

INGEST_HISTORY_SQL = f"WITH RECURSIVE {_LOADED.strip()} SELECT * FROM new_commits"

INCREMENTAL_REFRESH_SQL = f"""
WITH RECURSIVE {_REACH.strip()},
{_RECORDS.strip()},
stored AS (SELECT DISTINCT ON (repo, hash) * FROM commits WHERE repo IN (SELECT repo FROM heads)),
fresh AS (SELECT c.* FROM records c JOIN reach r ON r.repo = c.repo AND r.hash = c.hash
          WHERE c.repo IN (SELECT repo FROM stored)
            AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.repo = c.repo AND s.hash = c.hash)),
candidates AS (SELECT * FROM stored UNION ALL SELECT * FROM fresh)
SELECT repo, hash, author_email, committer_email, mergeTag, message, commit_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY commit_timestamp DESC, hash) AS rn FROM candidates)
WHERE rn <= 1000
"""

HISTORY_STORE_WRITE_SQL = f"""
WITH {_RECORDS.strip()}
SELECT * FROM records
UNION ALL
SELECT * FROM commits WHERE repo NOT IN (SELECT repo FROM commit_log)
"""

INGEST_REPORT_EXPORT_SQL = f"""
WITH RECURSIVE {_LOADED.strip()},
{_SNAPSHOT.strip()},
loaded AS (SELECT DISTINCT repo FROM new_commits),
all_commits AS (
  SELECT * FROM commits WHERE repo NOT IN (SELECT repo FROM loaded)
  UNION ALL SELECT * FROM new_commits),
all_files AS (
  SELECT repo, commit_hash, name FROM file_paths WHERE repo NOT IN (SELECT repo FROM loaded)
  UNION ALL
  SELECT s.repo, s.commit_hash, s.name FROM snapshot s JOIN kept k ON k.repo = s.repo AND k.hash = s.commit_hash),
flags AS (SELECT repo, hash, bool_or({_REPORT}) AS report_fix FROM all_commits GROUP BY repo, hash),
joined AS (SELECT DISTINCT f.repo, f.commit_hash AS hash, f.name AS filename, g.report_fix
           FROM all_files f JOIN flags g ON f.repo = g.repo AND f.commit_hash = g.hash),
counts AS (SELECT repo, filename, count(*) FILTER (WHERE report_fix) AS fixes_count, count(*) AS all_count
           FROM joined GROUP BY repo, filename)
SELECT repo, filename, fixes_count, all_count, CAST(fixes_count / all_count AS FLOAT) AS bug_spot_likelihood
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS rn
      FROM counts WHERE fixes_count >= 1)
WHERE rn <= 10
"""

STORE_SCAN_SQL = "SELECT repo, hash, author_email, committer_email, mergeTag, message, commit_timestamp FROM commits"

# A float as its shortest round-trip text, without a trailing '.0'.
_FLOAT_TEXT = "regexp_replace(CAST({x} AS VARCHAR), '\\.0$', '')"

BUGSPOTS_REPORT_TEXT_SQL = f"""
WITH spots AS ({BUGSPOTS_SQL})
SELECT DISTINCT repo, 0 AS line_no, 'filename fix commits all commits bugspot likelihood' AS line FROM commits
UNION ALL
SELECT repo, CAST(row_number() OVER (PARTITION BY repo ORDER BY fixes_count DESC, filename) AS INTEGER),
       filename || ' ' || fixes_count || ' ' || all_count || ' ' || {_FLOAT_TEXT.format(x="bug_spot_likelihood")}
FROM spots
"""

EXPORT_TYPED_SQL = f"""
SELECT repo, filename, message, author_email, hash, bug_spot_likelihood, commit_timestamp FROM ({EXPORT_ROWS_SQL})
"""

EXPORT_TEXT_SQL = f"""
SELECT repo, coalesce(filename, '') AS filename, coalesce(message, '') AS message,
       coalesce(author_email, '') AS author_email, coalesce(hash, '') AS hash,
       coalesce({_FLOAT_TEXT.format(x="bug_spot_likelihood")}, '') AS bug_spot_likelihood,
       coalesce(strftime(commit_timestamp, '%Y-%m-%d %H:%M:%S +0000 UTC'), '') AS commit_timestamp
FROM ({EXPORT_ROWS_SQL})
"""

UNREACHABLE_COMMITS_SQL = f"""
WITH RECURSIVE {_REACH.strip()},
c AS (SELECT DISTINCT repo, hash FROM commit_log WHERE repo IN (SELECT repo FROM heads))
SELECT c.repo, c.hash,
       coalesce((SELECT list_sort(list(g.ref)) FROM git_refs g WHERE g.repo = c.repo AND g.hash = c.hash),
                CAST([] AS VARCHAR[])) AS refs
FROM c WHERE NOT EXISTS (SELECT 1 FROM reach r WHERE r.repo = c.repo AND r.hash = c.hash)
"""

CUSTOM_KEYWORD_EXPORT_SQL = EXPORT_ROWS_SQL.replace(
    _EXPORT, f"coalesce(len(list_intersect(regexp_extract_all({_SUBJECT}, '[a-z]+'), ['revert','fixes'])) > 0, false)"
)

BUGSPOT_BACKTEST_SQL = f"""
WITH RECURSIVE {_CHANGED.strip()},
c AS (SELECT repo, hash, CAST(year(any_value({_UTC})) AS INTEGER) AS year FROM commit_log
      GROUP BY repo, hash HAVING bool_or({_WORD_FIX})),
f AS (SELECT DISTINCT c.repo, c.year, c.hash, x.name FROM c JOIN changed x ON x.repo = c.repo AND x.commit_hash = c.hash),
y AS (SELECT repo, year, count(DISTINCT name) AS fixed_files FROM f GROUP BY repo, year),
past AS (SELECT y.repo, y.year, f.name, count(*) AS n FROM y JOIN f ON f.repo = y.repo AND f.year < y.year
         GROUP BY y.repo, y.year, f.name),
best AS (SELECT *, row_number() OVER (PARTITION BY repo, year ORDER BY n DESC, name) AS rn FROM past)
SELECT b.repo, b.year, count(*) AS forecast_files, any_value(y.fixed_files) AS fixed_files,
       count(*) FILTER (WHERE (b.repo, b.year, b.name) IN (SELECT repo, year, name FROM f)) AS hits,
       count(*) FILTER (WHERE (b.repo, b.year, b.name) IN (SELECT repo, year, name FROM f)) / count(*) AS hit_rate
FROM best b JOIN y ON y.repo = b.repo AND y.year = b.year WHERE b.rn <= 10 GROUP BY b.repo, b.year
"""

RELEASE_FIXES_SQL = f"""
WITH RECURSIVE c AS (
  SELECT repo, hash, any_value({_UTC}) AS ts, bool_or({_EXPORT}) AS is_fix FROM commit_log GROUP BY repo, hash),
r AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY released_at, ref) AS n FROM (
  SELECT DISTINCT g.repo, g.ref, g.hash, c.ts AS released_at FROM git_refs g
  JOIN c ON c.repo = g.repo AND c.hash = g.hash WHERE starts_with(g.ref, 'refs/tags/'))),
walk AS (
  SELECT repo, n, hash FROM r
  UNION
  SELECT p.repo, w.n, p.parent_hash FROM walk w JOIN commit_parents p ON p.repo = w.repo AND p.hash = w.hash),
shipped AS (SELECT repo, hash, min(n) AS n FROM walk GROUP BY repo, hash)
SELECT r.repo, r.ref, r.hash, r.released_at, count(c.hash) AS commits, count(*) FILTER (WHERE c.is_fix) AS fixes
FROM r LEFT JOIN shipped s ON s.repo = r.repo AND s.n = r.n LEFT JOIN c ON c.repo = s.repo AND c.hash = s.hash
GROUP BY r.repo, r.ref, r.hash, r.released_at
"""

# An underscore separates words, but not for the pattern's word boundary.
FIX_LATENCY_SQL = rf"""
WITH texts AS (SELECT repo, hash, message AS t FROM commit_log UNION SELECT repo, hash, note FROM commit_notes),
named AS (
  SELECT DISTINCT repo, hash, unnest(regexp_extract_all(replace(lower(t), '_', '-'),
    '\b(?:fix|fixes|fixed|revert|reverts|reverted):?\s+(?:commit\s+)?([0-9a-f]{{7,40}})\b', 1)) AS name FROM texts),
c AS (SELECT repo, hash, any_value({_UTC}) AS ts FROM commit_log GROUP BY repo, hash),
meant AS (SELECT n.repo, n.name, min(c.hash) AS hash FROM (SELECT DISTINCT repo, name FROM named) n
          JOIN c ON c.repo = n.repo AND substr(c.hash, 1, 7) = substr(n.name, 1, 7) AND starts_with(c.hash, n.name)
          GROUP BY n.repo, n.name HAVING count(*) = 1),
lives AS (
  SELECT m.repo, m.hash, min(epoch(a.ts) - epoch(b.ts)) AS s
  FROM named n JOIN meant m ON m.repo = n.repo AND m.name = n.name
  JOIN c a ON a.repo = n.repo AND a.hash = n.hash JOIN c b ON b.repo = m.repo AND b.hash = m.hash
  WHERE a.ts > b.ts GROUP BY m.repo, m.hash)
SELECT repo, count(*) AS fixed_commits, avg(s) AS mean_seconds, quantile_cont(s, 0.5) AS median_seconds
FROM lives GROUP BY repo
"""

REFERENCE_SQL = {
}
