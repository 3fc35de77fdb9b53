"""Fixed values shared by every operator."""

# Recipe stamp of the current conversion: all text, zstd, period as text.
# Changing any part of it makes every published month out of date.
RECIPE = "v1|dtype=str|compression=zstd|period=str"

# Manifest document version understood by the reader.
SCHEMA_VERSION = 1

# Name of the month column added to every converted record.
PERIOD_COLUMN = "periodo_referencia"

# Reason codes of the change planner, in rule order.
REASON_NOT_DOWNLOADED = "not_downloaded"
REASON_NEW = "new"
REASON_SOURCE_CHANGED = "source_changed"
REASON_RECIPE_CHANGED = "recipe_changed"
REASON_FORCED = "forced"
REASON_UNCHANGED = "unchanged"
REASON_SAMPLE = "sample"
REASON_NOT_CACHED = "not_cached"

# Commit batch bounds: a batch closes after the file that reaches either.
BATCH_MAX_FILES = 25
BATCH_MAX_BYTES = 2 * 1024 ** 3

# Size of the local build cache at which a warning is raised.
CACHE_WARN_BYTES = 5 * 1024 ** 3

# Candidate text encodings, tried in this order; the first that decodes the
# whole file wins.
ENCODINGS = ("utf-8-sig", "cp1252", "latin-1")

# Bytes that cp1252 leaves undefined; a file holding any of them is latin-1.
CP1252_UNDEFINED = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

# cp1252 characters for bytes 0x80..0x9F (the rest of the code page equals
# latin-1).  In byte order; undefined bytes are absent.
CP1252_HIGH = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„",
    0x85: "…", 0x86: "†", 0x87: "‡", 0x88: "ˆ",
    0x89: "‰", 0x8A: "Š", 0x8B: "‹", 0x8C: "Œ",
    0x8E: "Ž", 0x91: "‘", 0x92: "’", 0x93: "“",
    0x94: "”", 0x95: "•", 0x96: "–", 0x97: "—",
    0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›",
    0x9C: "œ", 0x9E: "ž", 0x9F: "Ÿ",
}

# Candidate CSV delimiters; ties in frequency go to the earlier one.
DELIMITERS = (";", ",", "\t", "|")

# Number of leading lines (or sheet rows) examined to find the header.
HEAD_LINES = 20

# Portuguese month names and their three-letter forms, January first, as
# they appear in resource names (accents already stripped: 'marco').
MONTH_NAMES = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)
MONTH_ABBREVIATIONS = (
    "jan", "fev", "mar", "abr", "mai", "jun",
    "jul", "ago", "set", "out", "nov", "dez",
)

# File signatures used to classify landed bytes.
MAGIC_ZIP = b"PK\x03\x04"
MAGIC_OLE2 = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
UTF8_BOM = b"\xef\xbb\xbf"
XLSX_WORKBOOK_MEMBER = "xl/workbook.xml"
