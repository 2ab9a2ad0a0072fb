SELECT * FROM {{finite_archive}} WHERE aqs_param_code <> ''
