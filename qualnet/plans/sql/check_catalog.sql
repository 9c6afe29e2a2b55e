select site, check_type, check_name from dc_output union select site, check_type, check_name from vc_output union select site, check_type, check_name from uc_output union select site, check_type, check_name from cfd_output union select site, check_type, check_name from fot_output union select site, check_type, check_name from bmc_output union select site, check_type, check_name from ecp_output
