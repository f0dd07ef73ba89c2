SELECT COLUMNS(lambda name: name NOT SIMILAR TO '(ASSET_CLASS|STRATEGY|SECURITY_TYPE|STATUS|_).*')
FROM ${securities_mart}
