SELECT * FROM {{gauges}}
