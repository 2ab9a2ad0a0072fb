SELECT * FROM (
    SELECT site_code, fact_date, column_name, cell
    FROM {{wide_cells}} LEFT JOIN {{element_names}} USING (param_name)
) PIVOT (max(cell) FOR column_name IN (
    'aluminum', 'arsenic', 'bromine', 'calcium', 'chlorine', 'chromium', 'copper', 'iron',
    'potassium', 'magnesium', 'manganese', 'sodium', 'nickel', 'phosphorus', 'rubidium',
    'selenium', 'silicon', 'strontium', 'titanium', 'vanadium', 'zinc', 'zirconium'
))
