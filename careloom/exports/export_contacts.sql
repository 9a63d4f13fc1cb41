-- The selected sites' listed contacts.
-- uses: contact_extract, selected_sites
SELECT
    PatientPK, SiteCode, PatientID, FacilityName, VisitID, ObsGroupID,
    coalesce(PartnerPersonID, '') AS PartnerPersonID,
    ContactAge,
    ['Male', 'Female'][ContactSex] AS ContactSex,
    MAP {
        5555: 'Married monogamous', 6290: 'Married polygamous', 1058: 'Divorced', 1059: 'Widowed',
        1057: 'Single', 1175: 'N/A (Child)'
    }[ContactMaritalStatus] AS ContactMaritalStatus,
    MAP {
        970: 'Mother', 971: 'Father', 972: 'Sibling', 1565: 'Child', 1669: 'Sexual partner-spouse',
        1670: 'Sexual partner-other', 7246: 'Co-wife', 105: 'Injectable drug user'
    }[RelationshipWithPatient] AS RelationshipWithPatient,
    ['No', 'Yes'][ScreenedForIpv + 1] AS ScreenedForIpv,
    MAP {
        9303: 'Sexual', 1789: 'Physical', 7020: 'Emotional', 1107: 'No IPV', 1175: 'N/A (Child)'
    }[IpvScreeningOutcome] AS IpvScreeningOutcome,
    ['No', 'Yes'][CurrentlyLivingWithIndexClient + 1] AS CurrentlyLivingWithIndexClient,
    ['No', 'Yes'][KnowledgeOfHivStatus + 1] AS KnowledgeOfHivStatus,
    MAP {
        11734: 'Dual referral', 11733: 'Provider referral', 9025: 'Contract referral',
        10648: 'Passive referral'
    }[PnsApproach] AS PnsApproach
FROM contact_extract
WHERE SiteCode IN (FROM selected_sites)
