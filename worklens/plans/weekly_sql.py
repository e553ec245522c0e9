"""DuckDB statements of the attendance, asset and board reports for as_of 2024-01-29, used by the
tests as an independent statement of what each report returns."""

_ROSTER = "roster AS (SELECT DISTINCT * FROM roster_daily WHERE snapshotDay = DATE '2024-01-29')"

_CLOCK = _ROSTER + """,
clock AS (
  SELECT a.userId, a.data.code AS code, CAST(substr(a.time, 1, 10) AS DATE) AS d,
         CAST(substr(a.time, 12, 2) AS INT) * 3600 + CAST(substr(a.time, 15, 2) AS INT) * 60
         + CAST(substr(a.time, 18, 2) AS INT) AS secs, r.deptName, r.deptId
  FROM activity_log a JOIN roster r ON a.userId = r.userId
  WHERE a.logDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28' AND a.companyId = 4 AND a.appName = 'EHR'
    AND a.data.code IN ('defaultClockIn', 'defaultClockOut')
    AND regexp_full_match(a.time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4}')
    AND r.deptName IS NOT NULL AND r.deptName <> 'null')"""


def _hms(x: str) -> str:
    return (f"printf('%02d:%02d:%02d', ({x}) // 3600, (({x}) % 3600) // 60, ({x}) % 60)")


CLOCK_MEAN_PER_DEPARTMENT = f"""
WITH {_CLOCK}
SELECT deptName, deptId, code, {_hms('CAST(floor(avg(secs)) AS BIGINT)')} AS average, 'week' AS type,
       DATE '2024-01-22' AS date
FROM clock GROUP BY deptName, deptId, code"""

CLOCK_MEAN_PER_DEPARTMENT_WEEKDAY = f"""
WITH {_CLOCK}
SELECT deptName, deptId, code, dayname(d) AS day, count(*) AS count,
       {_hms('CAST(floor(avg(secs)) AS BIGINT)')} AS average, 'week' AS type, DATE '2024-01-22' AS date
FROM clock GROUP BY deptName, deptId, code, dayname(d)"""

CLOCK_TIME_HISTOGRAM = f"""
WITH {_CLOCK},
w AS (SELECT code, d, (secs // 1800) * 1800 AS slot, count(*) AS k FROM clock GROUP BY code, d, (secs // 1800) * 1800)
SELECT code, {_hms('slot')} AS time, avg(k) AS count, 'week' AS type, DATE '2024-01-22' AS date
FROM w GROUP BY code, slot"""

_VALID = _ROSTER + """,
pairs AS (SELECT DISTINCT userId, position FROM roster),
res AS (
  SELECT b.*, p.position, epoch(b.endTime) - epoch(b.startTime) AS secs
  FROM asset_bookings b JOIN pairs p ON b.userId = p.userId
  WHERE (b.startDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28' OR b.endDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28')
    AND b.delFlag = 0 AND b.startDay = b.endDay)"""

ASSET_HOURS_PER_ITEM = f"""
WITH {_VALID}
SELECT assetName, assetId, itemName, itemId, sum(secs) / 3600.0 AS shareHour, 'week' AS type, DATE '2024-01-22' AS date
FROM res GROUP BY assetName, assetId, itemName, itemId"""

ASSET_HOURS_PER_ITEM_WEEKDAY = f"""
WITH {_VALID}
SELECT dayname(CAST(startTime AT TIME ZONE 'Asia/Seoul' AS DATE)) AS day, assetName, assetId, itemName, itemId,
       sum(secs) / 3600.0 AS shareTime, 'week' AS type, DATE '2024-01-22' AS date
FROM res GROUP BY 1, assetName, assetId, itemName, itemId"""

BOOKINGS_PER_DEPARTMENT = f"""
WITH {_VALID},
j AS (SELECT r.deptName, r.deptId, r.deptPath FROM res LEFT JOIN roster r ON res.userId = r.userId),
heads AS (SELECT deptId, count(*) AS h FROM roster GROUP BY deptId)
SELECT c.deptId, c.deptName, c.deptPath, c.count, c.count / heads.h AS cmpr, 'week' AS type, DATE '2024-01-22' AS date
FROM (SELECT deptId, deptName, deptPath, count(*) AS count FROM j WHERE deptName IS NOT NULL
      GROUP BY deptId, deptName, deptPath) c JOIN heads ON c.deptId = heads.deptId"""

BOOKINGS_PER_POSITION = f"""
WITH {_VALID},
heads AS (SELECT position, count(*) AS h FROM roster WHERE userId IS NOT NULL GROUP BY position)
SELECT c.position, c.count, c.count / heads.h AS cmpr, 'week' AS type, DATE '2024-01-22' AS date
FROM (SELECT position, count(*) AS count FROM res WHERE position IS NOT NULL AND position <> '' GROUP BY position) c
JOIN heads ON c.position = heads.position"""

ASSET_ITEM_UTILISATION = f"""
WITH {_VALID},
h AS (SELECT assetName, assetId, itemName, itemId, startTime, sum(secs) / 3600.0 AS h FROM res
      GROUP BY assetName, assetId, itemName, itemId, startTime)
SELECT assetName, assetId, itemName, itemId,
       round(avg(CASE WHEN h < 13 THEN h / 12 * 100 ELSE 100 END), 1) AS assetRate, 'week' AS type,
       DATE '2024-01-22' AS date
FROM h GROUP BY assetName, assetId, itemName, itemId"""

_BOARD = _ROSTER + """,
bj AS (
  SELECT a.action, a.data.postId AS postId, r.userId, r.userName, r.position, r.deptName, r.deptId, r.deptPath
  FROM activity_log a JOIN roster r ON a.userId = r.userId
  WHERE a.logDay BETWEEN DATE '2024-01-22' AND DATE '2024-01-28' AND a.companyId = 4 AND a.appName = 'BOARD'
    AND a.action IN ('RECOMMEND', 'READ_CONTENT', 'CREATE_CONTENT')
    AND r.deptName IS NOT NULL AND r.deptName <> 'null')"""

BOARD_ACTIONS_PER_DEPARTMENT = f"""
WITH {_BOARD},
heads AS (SELECT deptName, count(*) AS h FROM roster GROUP BY deptName)
SELECT c.action, c.deptName, c.deptId, c.deptPath, c.count, c.count / heads.h AS cmpr, 'week' AS type,
       DATE '2024-01-22' AS date
FROM (SELECT action, deptName, deptId, deptPath, count(*) AS count FROM bj GROUP BY ALL) c
JOIN heads ON c.deptName = heads.deptName"""

BOARD_ACTIONS_PER_POSITION = f"""
WITH {_BOARD},
heads AS (SELECT position, count(DISTINCT userId) AS h FROM roster GROUP BY position)
SELECT c.action, c.position, c.count, c.count / heads.h AS cmpr, 'week' AS type, DATE '2024-01-22' AS date
FROM (SELECT action, position, count(*) AS count FROM bj WHERE position IS NOT NULL AND position <> '' GROUP BY ALL) c
JOIN heads ON c.position = heads.position"""

BOARD_ACTIONS_PER_USER = f"""
WITH {_BOARD}
SELECT action, userId, userName, position, deptName, deptId, deptPath, count(*) AS count, 'week' AS type,
       DATE '2024-01-22' AS date
FROM bj GROUP BY ALL"""

BOARD_ACTIONS_PER_POST = f"""
WITH {_BOARD}
SELECT bj.action, bj.postId, p.title, count(*) AS count, 'week' AS type, DATE '2024-01-22' AS date
FROM bj LEFT JOIN board_posts p ON bj.postId = p.postId
WHERE bj.action IN ('RECOMMEND', 'READ_CONTENT')
GROUP BY bj.action, bj.postId, p.title"""
