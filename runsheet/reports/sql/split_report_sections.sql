SELECT *, len(split(line, ','))::INT AS fields FROM report_section_lines
