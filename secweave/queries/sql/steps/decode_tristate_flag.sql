SELECT sec_id, status_flag, MAP {'A': true, 'I': false}[upper(trim(status_flag))] AS is_active FROM securities
