"""Jobs that read a folder of tables and compose operators, plus plan helpers."""
