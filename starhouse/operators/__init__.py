"""Generic warehouse operators: cleansing rules, keys, joins, ranking and checks."""
