SELECT * FROM {{gold}}
