"""Jobs over a folder of landed tables.

Each job takes (spark, data_dir), where data_dir holds the landed tables as
'<name>.parquet', reads what it needs with declared schemas and returns a
DataFrame; nothing is collected to the driver.
"""
