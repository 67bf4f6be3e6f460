SELECT id, batch_id, bucket_date, probe_cc, test_name, test_runtime, test_keys.success AS success,
       annotations.platform AS platform
FROM measurements
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, bucket_date DESC NULLS LAST, probe_cc DESC NULLS LAST, probe_asn DESC NULLS LAST, probe_city DESC NULLS LAST, probe_ip DESC NULLS LAST, test_name DESC NULLS LAST, test_version DESC NULLS LAST, software_name DESC NULLS LAST, software_version DESC NULLS LAST, backend_version DESC NULLS LAST, data_format_version DESC NULLS LAST, input DESC NULLS LAST, input_hashes DESC NULLS LAST, options DESC NULLS LAST, report_id DESC NULLS LAST, report_filename DESC NULLS LAST, measurement_start_time DESC NULLS LAST, test_start_time DESC NULLS LAST, test_runtime DESC NULLS LAST, annotations DESC NULLS LAST, test_keys DESC NULLS LAST, batch_id DESC NULLS LAST) = 1
