WITH reported AS {{normalize/reported_values}}
FROM {{normalize/computed_values}}
