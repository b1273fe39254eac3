SELECT table_name, row_id, reasons FROM all_reasons WHERE len(reasons) > 0
