"""Table storage, source folders, workbooks, delimited text and the serving database."""
