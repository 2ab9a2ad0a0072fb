SELECT lower(element) AS column_name, element || ' (Fine)' AS param_name
FROM unnest([
    'Aluminum', 'Arsenic', 'Bromine', 'Calcium', 'Chlorine', 'Chromium', 'Copper', 'Iron',
    'Potassium', 'Magnesium', 'Manganese', 'Sodium', 'Nickel', 'Phosphorus', 'Rubidium',
    'Selenium', 'Silicon', 'Strontium', 'Titanium', 'Vanadium', 'Zinc', 'Zirconium'
]) AS elements(element)
