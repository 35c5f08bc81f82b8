"""Jobs: one function per query, taking ``(spark, tables_dir)``.

Each job reads the landed tables below ``tables_dir`` with declared schemas and
returns a lazy DataFrame; nothing is collected to the driver.
"""
