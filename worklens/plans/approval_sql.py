"""DuckDB statements of the approval reports for as_of 2024-01-29, used by the tests as an
independent statement of what each report returns (tables are views named after the inputs)."""

_ROSTER = "roster AS (SELECT DISTINCT * FROM roster_daily WHERE snapshotDay = DATE '2024-01-29')"

_EVENTS = """
ev AS (
  SELECT userId, time, data, CAST(substr(time, 1, 10) AS DATE) AS eventDate, action
  FROM activity_log
  WHERE logDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28' AND companyId = 4 AND appName = 'APPROVAl'
    AND regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4}'))"""

_DRAFT_ROWS = """
drafts AS (SELECT userId, dayname(eventDate) AS day, data.formName AS formName, data.documentId AS documentId
           FROM ev WHERE action = 'DRAFT')"""

_DRAFTS = _EVENTS + "," + _DRAFT_ROWS + """,
dj AS (SELECT d.day, d.formName, d.userId, r.userName, r.position, r.deptName, r.deptId, r.deptPath
       FROM drafts d LEFT JOIN roster r ON d.userId = r.userId)"""

_APPROVALS = _EVENTS + """,
appr AS (
  SELECT userId, eventDate, data.docStatus AS docStatus, data.documentId AS documentId,
         epoch(try_strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S'))
         - epoch(try_strptime(replace(substr(data.prevCompletedAt, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS secs
  FROM ev WHERE action = 'APPROVAL'),
aj AS (SELECT a.*, r.userName, r.position, r.deptName, r.deptId, r.deptPath
       FROM appr a LEFT JOIN roster r ON a.userId = r.userId)"""

DRAFTS_PER_WEEKDAY = f"""
WITH {_ROSTER}, {_DRAFTS}
SELECT day, count(*) AS count, 'week' AS type, DATE '2024-01-22' AS date FROM dj GROUP BY day"""

DRAFTS_PER_FORM_WEEKDAY = f"""
WITH {_ROSTER}, {_DRAFTS}
SELECT day, formName, count(*) AS count, 'week' AS type, DATE '2024-01-22' AS date FROM dj GROUP BY day, formName"""

DRAFTS_PER_USER = f"""
WITH {_ROSTER}, {_DRAFTS}
SELECT userId, userName, deptName, deptId, deptPath, position, count(*) AS count, 'week' AS type,
       DATE '2024-01-22' AS date
FROM dj WHERE userName IS NOT NULL AND userName <> ''
GROUP BY userId, userName, deptName, deptId, deptPath, position"""

DRAFTS_PER_POSITION = f"""
WITH {_ROSTER}, {_DRAFTS},
heads AS (SELECT position, count(DISTINCT userId) AS h FROM roster GROUP BY position)
SELECT c.position, c.count, c.count / heads.h AS cmpr, 'week' AS type, DATE '2024-01-22' AS date
FROM (SELECT position, count(*) AS count FROM dj WHERE position IS NOT NULL AND position <> '' GROUP BY position) c
JOIN heads ON c.position = heads.position"""

DRAFTS_PER_DEPARTMENT = f"""
WITH {_ROSTER}, {_DRAFTS},
heads AS (SELECT deptName, count(*) AS h FROM roster GROUP BY deptName)
SELECT c.deptName, c.deptId, c.deptPath, c.count, c.count / heads.h AS cmpr, 'week' AS type, DATE '2024-01-22' AS date
FROM (SELECT deptName, deptId, deptPath, count(*) AS count FROM dj WHERE deptName IS NOT NULL
      GROUP BY deptName, deptId, deptPath) c
JOIN heads ON c.deptName = heads.deptName"""

APPROVAL_OUTCOMES_PER_DAY = f"""
WITH {_ROSTER}, {_APPROVALS}
SELECT eventDate AS date, nullif(count(*) FILTER (WHERE docStatus = 'COMPLETE'), 0) AS complete,
       count(*) FILTER (WHERE docStatus = 'RETURN') AS withdraw
FROM aj WHERE docStatus IN ('COMPLETE', 'RETURN') GROUP BY eventDate"""

APPROVAL_SPEED_PER_USER = f"""
WITH {_ROSTER}, {_APPROVALS}
SELECT userName, userId, position, deptName, deptId, deptPath, avg(secs / 60.0) AS averageSpeed,
       count(userName) AS count, 'week' AS type, DATE '2024-01-22' AS date
FROM aj WHERE secs > 0
GROUP BY userName, userId, position, deptName, deptId, deptPath"""

APPROVAL_SPEED_PER_FORM = f"""
WITH {_ROSTER}, {_APPROVALS}, {_DRAFT_ROWS},
forms AS (SELECT DISTINCT documentId, formName FROM drafts)
SELECT f.formName, avg(aj.secs / 60.0) AS averageSpeed, count(*) AS count, 'week' AS type, DATE '2024-01-22' AS date
FROM aj JOIN forms f ON aj.documentId = f.documentId
WHERE f.formName IS NOT NULL GROUP BY f.formName"""

APPROVAL_SPEED_OVERALL = f"""
WITH {_ROSTER}, {_APPROVALS},
su AS (SELECT avg(secs / 60.0) AS averageSpeed, count(userName) AS count
       FROM aj WHERE secs > 0 GROUP BY userName, userId, position, deptName, deptId, deptPath)
SELECT avg(averageSpeed) AS averageSpeed, sum(count)::BIGINT AS count, 'week' AS type, DATE '2024-01-22' AS date FROM su"""

LATEST_PRIOR_RANK_PERIOD = """
WITH c AS (SELECT max(date) AS d FROM rank_history
           WHERE date IN (DATE '2024-01-15', DATE '2024-01-08', DATE '2024-01-01', DATE '2023-12-25', DATE '2023-12-18'))
SELECT h.* FROM rank_history h JOIN c ON h.date = c.d"""
