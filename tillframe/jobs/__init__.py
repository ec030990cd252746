"""Ready-to-run questions.

Each job takes a session and a folder holding the Parquet tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that store
tables write them under a fresh folder below the session's checkpoint
folder and return what they stored, read back.  Where a job's answer can be
stated in plain SQL, the SQL sits beside it as a module constant; the tests
compare both.
"""
