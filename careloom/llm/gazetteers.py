"""Gazetteers (word lists) for PII detection."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alexander Alice Amanda Ana Andrea Andreas Andrew Anna Anthony Antonio Barbara Brian
    Camille Carlos Carmen Catherine Charles Charlotte Christian Christine Christopher Claire Claudia
    Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Fatima Francisco François Gabriel
    George Hannah Hans Helen Henry Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica
    John Jorge José Joseph Juan Julia Julie Jürgen Karen Kevin Klaus Laura Linda Lisa Louis Lucas
    Lucía Luis Lukas Manuel Margaret Maria María Marie Martin Mary Matthew Michael Michel Michelle
    Miguel Mohammed Monika Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia Paul Pedro
    Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Sabine Samuel Sandra Sarah Sofia
    Sophie Stefan Stephanie Steven Susan Sylvie Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Adams Allen Álvarez Anderson Bauer Becker Bernard Brown Campbell Carter Chen Clark Davis Díaz
    Dubois Dupont Durand Evans Fernández Fischer Fournier Garcia García Girard Gómez González Harris
    Hernández Hoffmann Jackson Jiménez Johnson Jones Khan Kim Koch Lambert Laurent Lee Lefebvre
    Leroy Lewis López Martin Martínez Meyer Miller Mitchell Moore Moreau Moreno Müller Muñoz Nelson
    Nguyen Patel Pérez Richter Roberts Robinson Rodríguez Romero Roux Ruiz Sánchez Schäfer Schmidt
    Schneider Schulz Scott Singh Smith Taylor Thompson Torres Wagner Walker Wang Weber Williams
    Wilson Wright
""".split()

HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

# Capitalised sentence-initial words that often precede a name but are not part of it.
SENTENCE_STARTERS = """
    A An And Ask At But By Call Contact Dear For From Hello Hi If In Meet On Please Thanks The Then
    To When With Bonjour Cher Chère La Le Les Das Der Die Hallo Liebe Lieber El Hola Los
""".split()

# Words that mark a capitalised phrase as a location, organisation or weekday, not a person.
NON_PERSON_WORDS = """
    Airport Avenue Bank Bridge Center Centre Church City College Company Corporation County
    Department Foundation Group Hospital Hotel Inc Institute Island Lake Library Ltd Museum Park
    Press River Road Saint San Santa School Square Station Street University Monday Tuesday
    Wednesday Thursday Friday Saturday Sunday
""".split()

# Street types in English, French and Spanish, and German street name suffixes.
ENGLISH_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Way Place".split()
)
FRENCH_STREET_TYPES = "rue avenue boulevard allée chemin impasse place quai".split()
SPANISH_STREET_TYPES = (
    "Calle calle Avenida avenida Paseo Plaza Camino Carretera".split()
)
GERMAN_STREET_TYPES = "straße strasse str. allee gasse platz weg".split()

# Month names in English, French, German and Spanish.
MONTHS = """
    January February March April May June July August September October November December
    janvier février mars avril mai juin juillet août septembre octobre novembre décembre
    Januar Februar März April Mai Juni Juli August September Oktober November Dezember
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()

# Email providers, common top-level domains, and role-based (non-personal) mailboxes.
EMAIL_PROVIDERS = "gmail gmx hotmail icloud mail outlook proton web yahoo".split()
TOP_LEVEL_DOMAINS = "com org net edu gov io de es fr uk".split()
ROLE_MAILBOXES = (
    "admin info noreply no-reply postmaster sales support webmaster".split()
)

# Number prefixes of the major card networks, and common country calling codes.
CARD_PREFIXES = "4 51 52 53 54 55 22 23 24 25 26 27 34 37 35 6011 62 65".split()
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91 234 254".split()
)
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()

# Prefixes of loopback, private and netmask addresses, which do not identify a person.
NON_PUBLIC_IP_PREFIXES = "0. 10. 127. 169.254. 192.168. 255.".split()

# Context keywords for each PII type, and keywords that indicate a number is not PII.
EMAIL_CUES = "mail email e-mail contact write reach courriel correo".split()
PHONE_CUES = (
    "phone tel telephone telefon téléphone teléfono call mobile cell fax".split()
)
CARD_CUES = "card visa mastercard amex carte karte kreditkarte tarjeta".split()
IP_ADDRESS_CUES = "ip ipv4 ipv6 host client login address".split()
ID_CUES = "ssn social taxpayer".split()
PASSPORT_CUES = "passport passeport reisepass passnummer pasaporte".split()
BANK_CUES = "iban account bank transfer konto compte cuenta".split()
BIRTH_CUES = "born birth birthday birthdate dob geboren né née nacido nacida".split()
ADDRESS_CUES = """
    address lives live living resides ship deliver home adresse habite wohnt dirección vive
""".split()
NAME_CUES = "name named dear contact signed sincerely regards patient author".split()
NON_PII_NUMBER_CUES = """
    version release build order invoice isbn serial sku tracking item model part section
""".split()
