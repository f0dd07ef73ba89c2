-- Each class with each parent that its rows name, and whether that parent is a class.
WITH links AS (
    SELECT DISTINCT asset_class_code AS code, parent_class_code AS parent FROM ${cleaned_classes}
    WHERE asset_class_code <> ''
)
SELECT *, ifnull(parent IN (SELECT code FROM links), false) AS is_class FROM links
