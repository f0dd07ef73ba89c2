FROM class_crosswalk_revised
