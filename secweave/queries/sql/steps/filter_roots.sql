SELECT asset_class_code, parent_class_code, asset_class_name FROM ${cleaned_classes}
WHERE ifnull(parent_class_code, '') = ''
