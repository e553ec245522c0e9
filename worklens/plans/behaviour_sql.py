"""DuckDB statements of the behaviour reports for as_of 2024-01-29, used by the tests as an
independent statement of what each report returns."""

_ROSTER = "roster AS (SELECT DISTINCT * FROM roster_daily WHERE snapshotDay = DATE '2024-01-29')"
_WEEK = "logDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28'"
_TIME_OK = "regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}')"

MAIL_ACTIONS = f"""
SELECT split_part(path, '/', 5) AS action, time, ua, split_part("user", '@', 1) AS email, 'MAIL' AS appName
FROM access_log
WHERE {_WEEK} AND logtype = 'webmail' AND "user" <> '-'
  AND path IN ('/api/mail/message/read', '/api/mail/message/write', '/api/mail/message/send')
  AND TRY_CAST(substr(time, 12, 2) AS INT) >= 7"""

WORKS_ACTIONS = f"""
SELECT CASE WHEN ends_with(path, 'activity') THEN 'regActRecord'
            WHEN contains(path, 'api/works/applets') THEN 'regDoc' ELSE 'comment' END AS action,
       time, ua, split_part("user", '@', 1) AS email, 'WORKS' AS appName
FROM access_log
WHERE {_WEEK} AND "user" <> '-' AND method = 'POST' AND code = 200
  AND (contains(path, 'api/works/applets') OR contains(path, 'api/works/activity'))
  AND (ends_with(path, 'docs') OR ends_with(path, 'activity') OR ends_with(path, 'comment'))"""

_UNIFIED = f"""{_ROSTER},
a AS (
  SELECT CASE WHEN l.appName = 'EHR' THEN l.data.code ELSE l.action END AS action, l.time,
         CASE WHEN l.userAgent IN ('GO-iPhone', 'GO-Android') THEN 'Mobile' ELSE 'PC' END AS userAgent,
         l.userName, l.userId, r.deptName, r.deptId, r.deptPath, l.appName, r.position
  FROM activity_log l JOIN roster r ON l.userId = r.userId
  WHERE l.{_WEEK} AND l.companyId = 4 AND r.deptName IS NOT NULL AND r.deptName <> ''),
web AS ({MAIL_ACTIONS} UNION ALL {WORKS_ACTIONS}),
b AS (
  SELECT w.action, w.time, CASE WHEN w.ua.os.family IN ('iOS', 'Android') THEN 'Mobile' ELSE 'PC' END AS userAgent,
         r.userName, r.userId, r.deptName, r.deptId, r.deptPath, w.appName, r.position
  FROM web w JOIN roster r ON w.email = r.loginId),
u AS (
  SELECT *, CAST(substr(time, 1, 10) AS DATE) AS date, strptime(time, '%Y-%m-%d %H:%M:%S %z') AS ts,
         CAST(substr(time, 12, 2) AS INT) * 3600 + CAST(substr(time, 15, 2) AS INT) * 60
         + CAST(substr(time, 18, 2) AS INT) AS secs
  FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
  WHERE {_TIME_OK.format(c='time')} AND CAST(substr(time, 12, 2) AS INT) >= 6)"""

UNIFIED_ACTIVITY_LOG = f"""
WITH {_UNIFIED}
SELECT action, time, userAgent, userName, userId, deptName, deptId, deptPath, appName, position, date FROM u"""

_DEVICE = """
SELECT userId, action,
       CASE WHEN count(*) FILTER (WHERE userAgent = 'Mobile') > count(*) FILTER (WHERE userAgent = 'PC')
            THEN 'Mobile' ELSE 'PC' END AS userAgent
FROM u GROUP BY userId, action"""

DOMINANT_DEVICE = f"WITH {_UNIFIED} {_DEVICE}"

CLOCK_IN_OUT_RANK = f"""
WITH {_UNIFIED},
c AS (SELECT action AS code, userId, userName, position, deptName, deptId, deptPath, avg(secs) AS m
      FROM u
      WHERE (action = 'defaultClockIn' AND secs // 3600 BETWEEN 6 AND 10)
         OR (action = 'defaultClockOut' AND secs // 3600 BETWEEN 15 AND 22)
      GROUP BY ALL)
SELECT userId, userName, position, deptName, deptId, deptPath,
       printf('%02d:%02d:%02d', CAST(floor(m) AS BIGINT) // 3600, (CAST(floor(m) AS BIGINT) % 3600) // 60,
              CAST(floor(m) AS BIGINT) % 60) AS averageTime,
       CAST(row_number() OVER (PARTITION BY code ORDER BY m, userId, deptId NULLS FIRST, deptName NULLS FIRST,
                               userName NULLS FIRST, position NULLS FIRST, deptPath NULLS FIRST) AS INT) AS rank,
       code, 'week' AS type, DATE '2024-01-22' AS date
FROM c"""

USER_APP_ADOPTION = f"""
WITH {_UNIFIED},
k AS (SELECT DISTINCT userName, userId, deptName, deptId, deptPath FROM u),
d AS (SELECT userName, userId, deptName, deptId, deptPath, appName, count(DISTINCT date) AS n FROM u
      WHERE appName IN ('APPROVAl', 'ASSET', 'WORKS', 'BOARD', 'CALENDAR', 'MAIL', 'CHAT', 'EHR', 'REPORT')
      GROUP BY ALL),
s AS (SELECT k.*, round(coalesce(sum(d.n / 7 * 100), 0) / 9, 2) AS avgRate FROM k
      LEFT JOIN d ON k.userId = d.userId AND k.userName IS NOT DISTINCT FROM d.userName
       AND k.deptName = d.deptName AND k.deptId = d.deptId AND k.deptPath IS NOT DISTINCT FROM d.deptPath
      GROUP BY ALL)
SELECT userName, userId, deptName, deptId, deptPath, avgRate, CAST(rank() OVER (ORDER BY avgRate DESC) AS INT) AS rank,
       (SELECT count(DISTINCT userId) FROM roster) AS memCount, 'week' AS type, DATE '2024-01-22' AS date
FROM s"""

_PAIR_ROWS = """
ids AS (SELECT userId, deptId FROM roster
        UNION ALL SELECT userId, unnest(string_split(deptPath, ':')) AS deptId FROM roster WHERE deptPath IS NOT NULL),
names AS (SELECT DISTINCT deptId, deptName FROM roster),
pairs AS (SELECT ids.userId, ids.deptId, names.deptName FROM ids JOIN names ON ids.deptId = names.deptId)"""
_PAIRS = _ROSTER + "," + _PAIR_ROWS

DEPARTMENT_MEMBERSHIP = f"""
WITH {_PAIRS}
SELECT deptId, deptName, count(*) AS memCount FROM pairs GROUP BY deptId, deptName"""

_LEAVES = """
SELECT DISTINCT deptId FROM roster
WHERE deptId NOT IN (SELECT unnest(string_split(deptPath, ':')) FROM roster WHERE deptPath IS NOT NULL)"""

LEAF_DEPARTMENTS = f"WITH {_ROSTER} {_LEAVES}"

DEPARTMENT_APP_ADOPTION = f"""
WITH {_UNIFIED}, {_PAIR_ROWS},
mem AS (SELECT deptId, deptName, count(*) AS memCount FROM pairs GROUP BY ALL),
ud AS (SELECT DISTINCT userId, appName, date FROM u),
n AS (SELECT p.deptName, p.deptId, ud.appName, count(DISTINCT (ud.userId, ud.date)) AS n
      FROM ud JOIN (SELECT DISTINCT userId, deptId, deptName FROM pairs) p ON ud.userId = p.userId GROUP BY ALL),
r AS (SELECT n.*, round(n.n / mem.memCount / 7 * 100, 2) AS rate FROM n JOIN mem USING (deptId, deptName)
      WHERE mem.memCount <> 1),
w AS (SELECT deptName, deptId,
        coalesce(max(rate) FILTER (WHERE appName = 'APPROVAl'), 0) AS "APPROVAl",
        coalesce(max(rate) FILTER (WHERE appName = 'ASSET'), 0) AS ASSET,
        coalesce(max(rate) FILTER (WHERE appName = 'WORKS'), 0) AS WORKS,
        coalesce(max(rate) FILTER (WHERE appName = 'BOARD'), 0) AS BOARD,
        coalesce(max(rate) FILTER (WHERE appName = 'CALENDAR'), 0) AS CALENDAR,
        coalesce(max(rate) FILTER (WHERE appName = 'MAIL'), 0) AS MAIL,
        coalesce(max(rate) FILTER (WHERE appName = 'CHAT'), 0) AS CHAT,
        coalesce(max(rate) FILTER (WHERE appName = 'EHR'), 0) AS EHR,
        coalesce(max(rate) FILTER (WHERE appName = 'REPORT'), 0) AS REPORT
      FROM r GROUP BY deptName, deptId),
leaf AS ({_LEAVES}),
f AS (SELECT w.*, ("APPROVAl" + ASSET + WORKS + BOARD + CALENDAR + MAIL + CHAT + EHR + REPORT) / 9 AS avgRate,
             CASE WHEN deptId IN (SELECT deptId FROM leaf) THEN 0 ELSE 1 END AS flag FROM w)
SELECT deptName, deptId, "APPROVAl", ASSET, WORKS, BOARD, CALENDAR, MAIL, CHAT, EHR, REPORT, avgRate, flag,
       CAST(CASE WHEN flag = 1 THEN 0 ELSE rank() OVER (ORDER BY avgRate DESC) END AS INT) AS rank,
       'week' AS type, DATE '2024-01-22' AS date
FROM f"""

USER_ACTION_PATTERN = f"""
WITH {_UNIFIED},
f1 AS (SELECT userName, userId, position, deptName, deptId, deptPath, date,
              arg_min(struct_pack(appName := appName, action := action), struct_pack(ts := ts, appName := appName, action := action)) AS p
       FROM u GROUP BY ALL),
f2 AS (SELECT userName, userId, position, deptName, deptId, deptPath, p.appName AS appName, p.action AS action,
              count(*) AS days FROM f1 GROUP BY ALL),
first AS (SELECT userName, userId, position, deptName, deptId, deptPath, max(struct_pack(days := days, appName := appName, action := action)) AS b
          FROM f2 GROUP BY ALL),
rest AS (SELECT * FROM u WHERE NOT EXISTS (
           SELECT 1 FROM first WHERE first.userId = u.userId AND first.b.action = u.action)),
s1 AS (SELECT userName, userId, position, deptName, deptId, deptPath, date, min(struct_pack(appName := appName, action := action)) AS p
       FROM rest GROUP BY ALL),
s2 AS (SELECT userName, userId, position, deptName, deptId, deptPath, p.appName AS appName, p.action AS action,
              count(*) AS days FROM s1 GROUP BY ALL),
second AS (SELECT userName, userId, position, deptName, deptId, deptPath, max(struct_pack(days := days, appName := appName, action := action)) AS b
           FROM s2 GROUP BY ALL),
fs AS (SELECT *, 'firstAction' AS code FROM first UNION ALL SELECT *, 'secondAction' AS code FROM second),
dev AS ({_DEVICE})
SELECT b.userName, b.userId, b.position, b.deptName, b.deptId, b.deptPath, b.b.appName AS appName,
       b.b.action AS action, b.code, dev.userAgent, 'week' AS type, DATE '2024-01-22' AS date
FROM fs b JOIN dev ON b.userId = dev.userId AND b.b.action = dev.action"""
