"""Declared schemas of the inputs, so scans never infer types."""

from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("documentId", T.LongType()),
    T.StructField("formName", T.StringType()),
    T.StructField("drafterName", T.StringType()),
    T.StructField("prevCompletedAt", T.StringType()),
    T.StructField("docStatus", T.StringType()),
    T.StructField("apprStatus", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("postId", T.LongType()),
])

ACTIVITY = T.StructType([
    T.StructField("companyId", T.IntegerType()),
    T.StructField("userId", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("deptName", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("appName", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("data", PAYLOAD),
    T.StructField("logDay", T.DateType()),
])

UA = T.StructType([T.StructField("os", T.StructType([T.StructField("family", T.StringType())]))])

ACCESS = T.StructType([
    T.StructField("logtype", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("ua", UA),
    T.StructField("logDay", T.DateType()),
])

ROSTER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("deptId", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("deptName", T.StringType()),
    T.StructField("companyId", T.IntegerType()),
    T.StructField("deptPath", T.StringType()),
    T.StructField("loginId", T.StringType()),
    T.StructField("domainName", T.StringType()),
    T.StructField("dutyName", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("snapshotDay", T.DateType()),
])

BOOKINGS = T.StructType([
    T.StructField("bookingId", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("assetId", T.LongType()),
    T.StructField("assetName", T.StringType()),
    T.StructField("itemId", T.LongType()),
    T.StructField("itemName", T.StringType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("startDay", T.DateType()),
    T.StructField("endDay", T.DateType()),
    T.StructField("delFlag", T.IntegerType()),
])

POSTS = T.StructType([
    T.StructField("postId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("date", T.DateType()),
])

RANK_HISTORY = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("averageSpeed", T.DoubleType()),
    T.StructField("posRank", T.IntegerType()),
    T.StructField("totalRank", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.DateType()),
])

LOG_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])

DUMP_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])

SPAM = T.StructType([
    T.StructField("receive_time", T.StringType()),
    T.StructField("report_time", T.StringType()),
    T.StructField("spam_type", T.StringType()),
    T.StructField("ad_type", T.StringType()),
    T.StructField("content", T.StringType()),
])

BY_NAME = {
    "activity_log": ACTIVITY,
    "access_log": ACCESS,
    "roster_daily": ROSTER,
    "asset_bookings": BOOKINGS,
    "board_posts": POSTS,
    "rank_history": RANK_HISTORY,
    "log_lines": LOG_LINES,
    "spam_dump_lines": DUMP_LINES,
    "spam_corpus": SPAM,
}
