SELECT * FROM {{sessions}}
