"""Line and record layouts of application, access and device logs.

Patterns are Java regular expressions evaluated by Spark's built-in
``rlike``/``regexp_extract``; application-log layouts use ``(?s)`` so a
message may span several lines of a stitched record.
"""

from __future__ import annotations

# A line that starts a new application-log record.
HEADER_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

# Application-log record layouts, tried in this order against the whole record.
# method: "yyyy-MM-dd HH:mm:ss [pkg.Class.fn(12)]-[LEVEL] msg"; the level is the
# first one of the first line, whatever the message holds.
METHOD_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \[([^\n]*?)\]-\[(\w{4,6})\] (.*)$"
# thread: "yyyy-MM-dd HH:mm:ss.SSS [thread] LEVEL logger - msg"; the thread ends at the
# first "] ", and the atomic group keeps a later one from being tried.
THREAD_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) (?>(\[.*?\]) )(\S+) (\S+) - (.*)$"
# plain: "yyyy-MM-dd HH:mm:ss msg"
PLAIN_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (.*)$"

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MILLI_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Exception or error class names mentioned in a record, e.g. java.io.IOException.
# A match can only begin where the last one ended (\G) or at a letter that follows no other
# small letter. Trying each letter of a long word would take time by the square of its length.
EXCEPTION_PATTERN = r"(?:\G|(?<![a-z]))([a-z][a-z0-9_]*+\.)++[A-Z][A-Za-z0-9_]*(Exception|Error)"

# A line of a stack trace inside a record; group 1 is the code it names.
STACK_PATTERN = r"\n\tat ([^(\n]*)"

# Web access logs. Combined format: the request is one quoted field and the
# size may be "-"; common format: three request parts and a numeric size.
# Both match at the start of the line; trailing text is ignored.
COMBINED_PATTERN = (r'^([0-9.]+) (\S+) (\S+) \[([^\]]+)\] "(.+?)" (\d{3}) (\d+|-) '
                    r'"([^"]*)" "([^"]*)"')
COMMON_PATTERN = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

# Device logs: outer JSON-like keys with an escaped inner JSON body.
# Lines containing any of these literal texts are dropped.
DEVICE_EXCLUDE = ['\\"type\\":\\"3\\"', '\\"imei\\":\\"\\"', "000000000000000", "Unknown"]
DEVICE_REQUIRED = ["logid", "imei"]
IMEI_PATTERN = r'\\"imei\\":\\"([A-Za-z0-9]+)\\"'
LOGID_PATTERN = r'"logid":"(\d+)",'
AREACODE_PATTERN = r'"areacode":"([^A-Za-z0-9_]+)",'
COMPACT_FORMAT = "yyyyMMddHHmmss"
