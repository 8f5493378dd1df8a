SELECT * EXCLUDE (money) FROM {{silver}}
